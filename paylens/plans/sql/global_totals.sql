-- Row count and exact amount of valid rows.
WITH valid AS (
    SELECT * FROM transaction_records
    WHERE NOT (customer_id IS NULL OR trim(customer_id, ' ') = '')
      AND amount IS NOT NULL AND NOT isnan(amount) AND NOT isinf(amount) AND amount > 0
)
SELECT count(*) AS rows, CAST(sum(CAST(amount AS DECIMAL(38, 2))) AS DOUBLE) AS total_amount
FROM valid
