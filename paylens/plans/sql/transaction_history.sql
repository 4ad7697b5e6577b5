-- Every valid version of each transaction with the period in which it held; null ids count as one id.
WITH valid AS (
    SELECT * FROM transaction_records
    WHERE NOT (customer_id IS NULL OR trim(customer_id, ' ') = '')
      AND amount IS NOT NULL AND NOT isnan(amount) AND NOT isinf(amount) AND amount > 0
),
versions AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY transaction_id, updated_at
            ORDER BY transaction_time DESC NULLS LAST, amount DESC NULLS LAST, status DESC NULLS LAST,
                     customer_id DESC NULLS LAST, order_date DESC NULLS LAST) AS rn
        FROM valid)
    WHERE rn = 1
)
SELECT transaction_id, customer_id, amount, status, transaction_time, updated_at, order_date,
       row_number() OVER w AS version, updated_at AS valid_from, lead(updated_at) OVER w AS valid_to,
       lead(1) OVER w IS NULL AS is_current
FROM versions
WINDOW w AS (PARTITION BY transaction_id ORDER BY updated_at ASC NULLS FIRST)
