-- How consecutive distinct valid versions of one transaction differ.
WITH valid AS (
    SELECT * FROM transaction_records
    WHERE NOT (customer_id IS NULL OR trim(customer_id, ' ') = '')
      AND amount IS NOT NULL AND NOT isnan(amount) AND NOT isinf(amount) AND amount > 0
),
v AS (SELECT DISTINCT * FROM valid WHERE transaction_id IS NOT NULL),
n AS (
    SELECT transaction_id, status, amount,
           row_number() OVER (
               PARTITION BY transaction_id
               ORDER BY updated_at ASC NULLS FIRST, transaction_time ASC NULLS FIRST, amount ASC NULLS FIRST,
                        status ASC NULLS FIRST, customer_id ASC NULLS FIRST, order_date ASC NULLS FIRST) AS version
    FROM v
)
SELECT a.status AS from_status, b.status AS to_status, count(*) AS transitions,
       count(*) FILTER (WHERE b.amount > a.amount) AS amount_raised,
       count(*) FILTER (WHERE b.amount < a.amount) AS amount_lowered,
       count(*) FILTER (WHERE b.amount = a.amount) AS amount_kept
FROM n a JOIN n b ON a.transaction_id = b.transaction_id AND b.version = a.version + 1
GROUP BY a.status, b.status
