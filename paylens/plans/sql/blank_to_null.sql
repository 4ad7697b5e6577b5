-- Blank customer references turned into null.
SELECT transaction_id,
       CASE WHEN trim(customer_id, ' ') = '' THEN NULL ELSE customer_id END AS customer_id,
       amount, status, transaction_time, updated_at, order_date
FROM transaction_records
