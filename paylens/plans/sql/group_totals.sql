-- Count and exact amount per customer reference.
WITH valid AS (
    SELECT * FROM transaction_records
    WHERE NOT (customer_id IS NULL OR trim(customer_id, ' ') = '')
      AND amount IS NOT NULL AND NOT isnan(amount) AND NOT isinf(amount) AND amount > 0
)
SELECT customer_id, count(*) AS n, CAST(sum(CAST(amount AS DECIMAL(38, 2))) AS DOUBLE) AS total
FROM valid GROUP BY customer_id
