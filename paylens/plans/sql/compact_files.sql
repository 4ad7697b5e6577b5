-- Rows and minimal file count per province folder.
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
cust AS (SELECT DISTINCT * FROM customer_records),
mapped AS (
    SELECT l.customer_id, l.transaction_id, l.amount, l.status, l.transaction_time, l.updated_at, l.order_date,
           c.customer_name, c.province, c.created_at
    FROM latest l JOIN cust c ON l.customer_id = c.customer_id
)
SELECT nullif(province, '') AS province, count(*) AS rows,
       CAST(ceil(count(*) / 100000.0) AS BIGINT) AS files
FROM mapped GROUP BY nullif(province, '')
