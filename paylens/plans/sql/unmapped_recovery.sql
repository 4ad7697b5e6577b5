-- Latest valid facts whose customer is found once padding and lower case are repaired.
WITH valid AS (
    SELECT * FROM transaction_records
    WHERE NOT (customer_id IS NULL OR trim(customer_id, ' ') = '')
      AND amount IS NOT NULL AND NOT isnan(amount) AND NOT isinf(amount) AND amount > 0
),
latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY transaction_id
            ORDER BY updated_at DESC NULLS LAST, transaction_time DESC NULLS LAST, amount DESC NULLS LAST,
                     status DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST) AS rn
        FROM valid)
    WHERE rn = 1
),
repaired AS (
    SELECT *, upper(regexp_replace(customer_id, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g')) AS reference FROM latest l
    WHERE NOT EXISTS (SELECT 1 FROM customer_records c WHERE c.customer_id = l.customer_id)
)
SELECT transaction_id, customer_id AS stored_customer_id, reference AS customer_id, amount, status, transaction_time,
       updated_at, order_date
FROM repaired r WHERE EXISTS (SELECT 1 FROM customer_records c WHERE c.customer_id = r.reference)
