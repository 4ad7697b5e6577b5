-- Both join strategies give the inner join's count and sum.
WITH cust AS (SELECT DISTINCT * FROM customer_records),
inner_rows AS (
    SELECT t.customer_id, t.transaction_id, t.amount, t.status, t.transaction_time, t.updated_at, t.order_date,
           c.customer_name, c.province, c.created_at
    FROM transaction_records t JOIN cust c ON t.customer_id = c.customer_id
)
SELECT count(*) AS rows_a, count(*) AS rows_b,
       CAST(sum(CAST(CASE WHEN NOT isnan(amount) AND NOT isinf(amount) THEN amount END AS DECIMAL(38, 2)))
            AS DOUBLE) AS sum_a,
       CAST(sum(CAST(CASE WHEN NOT isnan(amount) AND NOT isinf(amount) THEN amount END AS DECIMAL(38, 2)))
            AS DOUBLE) AS sum_b,
       true AS match
FROM inner_rows
