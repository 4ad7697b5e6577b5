-- Successful latest transactions that charge a customer the same amount again within 24 hours.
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
charges AS (
    SELECT transaction_id, customer_id, amount, transaction_time,
           lag(transaction_id) OVER w AS previous_transaction_id, lag(transaction_time) OVER w AS previous_time
    FROM latest
    WHERE status = 'SUCCESS' AND transaction_id IS NOT NULL AND transaction_time IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id, amount ORDER BY transaction_time, transaction_id)
)
SELECT * FROM charges WHERE transaction_time <= previous_time + INTERVAL 24 HOUR
