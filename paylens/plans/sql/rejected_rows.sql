-- Transaction rows that break a rule, with the reason.
WITH rejected AS (
    SELECT *,
           nullif(concat_ws(';',
               CASE WHEN customer_id IS NULL OR trim(customer_id, ' ') = '' THEN 'MISSING_CUSTOMER_ID' END,
               CASE WHEN amount IS NULL OR isnan(amount) OR isinf(amount) OR amount <= 0 THEN 'INVALID_AMOUNT' END),
           '') AS error_reason
    FROM transaction_records
)
SELECT * FROM rejected WHERE error_reason IS NOT NULL
