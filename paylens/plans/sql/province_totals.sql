-- Per-customer totals rolled up per province.
WITH valid AS (
    SELECT * FROM transaction_records
    WHERE NOT (customer_id IS NULL OR trim(customer_id, ' ') = '')
      AND amount IS NOT NULL AND NOT isnan(amount) AND NOT isinf(amount) AND amount > 0
),
cust AS (SELECT DISTINCT * FROM customer_records),
joined AS (
    SELECT v.*, c.customer_name, c.province, c.created_at
    FROM valid v JOIN cust c ON v.customer_id = c.customer_id
)
SELECT province, count(*) AS customers, CAST(sum(n) AS BIGINT) AS n_tx,
       CAST(sum(s) AS DOUBLE) AS total_amount
FROM (SELECT customer_id, province, count(*) AS n, sum(CAST(amount AS DECIMAL(38, 2))) AS s
      FROM joined GROUP BY customer_id, province)
GROUP BY province
