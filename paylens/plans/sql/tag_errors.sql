-- Every transaction row marked valid or not, with its reasons.
WITH rejected AS (
    SELECT *,
           nullif(concat_ws(';',
               CASE WHEN customer_id IS NULL OR trim(customer_id, ' ') = '' THEN 'MISSING_CUSTOMER_ID' END,
               CASE WHEN amount IS NULL OR isnan(amount) OR isinf(amount) OR amount <= 0 THEN 'INVALID_AMOUNT' END),
           '') AS error_reason
    FROM transaction_records
)
SELECT transaction_id, customer_id, amount, status, transaction_time, updated_at, order_date, error_reason IS NULL AS is_valid, error_reason FROM rejected
