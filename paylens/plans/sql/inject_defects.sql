-- Latest facts with defects and later versions added by id arithmetic.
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
k AS (
    SELECT *, try_cast(substr(transaction_id, 2) AS BIGINT) AS kk FROM latest WHERE transaction_id IS NOT NULL
),
changed AS (
    SELECT transaction_id,
           CASE WHEN kk % 100 IN (1, 4) THEN NULL WHEN kk % 100 = 2 THEN '  '
                WHEN kk % 100 = 5 THEN 'X' || customer_id ELSE customer_id END AS customer_id,
           CASE WHEN kk % 100 = 3 THEN 0.0 WHEN kk % 100 = 4 THEN -amount WHEN kk % 100 = 6 THEN NULL
                ELSE amount END AS amount,
           status, transaction_time, updated_at, order_date, kk
    FROM k
)
SELECT transaction_id, customer_id, amount, status, transaction_time, updated_at, order_date FROM changed
UNION ALL
SELECT transaction_id, customer_id, amount + 10, 'SUCCESS', transaction_time, updated_at + INTERVAL 1 HOUR, order_date
FROM changed WHERE kk % 20 = 7
UNION ALL
SELECT transaction_id, customer_id, -1.0, 'FAILED', transaction_time, updated_at + INTERVAL 2 HOUR, order_date
FROM changed WHERE kk % 100 = 27
