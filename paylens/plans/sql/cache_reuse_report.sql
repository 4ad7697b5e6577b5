-- Group count, province totals and ten largest customers from one set of totals.
WITH valid AS (
    SELECT * FROM transaction_records
    WHERE NOT (customer_id IS NULL OR trim(customer_id, ' ') = '')
      AND amount IS NOT NULL AND NOT isnan(amount) AND NOT isinf(amount) AND amount > 0
),
cust AS (SELECT DISTINCT * FROM customer_records),
joined AS (
    SELECT v.*, c.customer_name, c.province, c.created_at
    FROM valid v JOIN cust c ON v.customer_id = c.customer_id
),
g AS (
    SELECT customer_id, province, count(*) AS n_tx, sum(CAST(amount AS DECIMAL(38, 2))) AS t
    FROM joined GROUP BY customer_id, province
)
SELECT 'group_count' AS result, NULL AS customer_id, NULL AS province, count(*) AS n_tx,
       CAST(sum(t) AS DOUBLE) AS total_amount FROM g
UNION ALL
SELECT 'province_total', NULL, province, CAST(sum(n_tx) AS BIGINT), CAST(sum(t) AS DOUBLE) FROM g GROUP BY province
UNION ALL
SELECT * FROM (SELECT 'top_customer', customer_id, province, n_tx, CAST(t AS DOUBLE) FROM g
               ORDER BY t DESC, customer_id, province NULLS FIRST LIMIT 10)
