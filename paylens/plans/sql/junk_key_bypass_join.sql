-- Every fact, with its customers' attributes where found.
WITH cust AS (SELECT DISTINCT * FROM customer_records),
left_rows AS (
    SELECT t.customer_id, t.transaction_id, t.amount, t.status, t.transaction_time, t.updated_at, t.order_date,
           c.customer_name, c.province, c.created_at
    FROM transaction_records t LEFT JOIN cust c ON t.customer_id = c.customer_id
)
SELECT * FROM left_rows
