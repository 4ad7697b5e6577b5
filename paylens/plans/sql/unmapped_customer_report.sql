-- Unmatched latest facts per customer reference.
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
unmapped AS (
    SELECT l.customer_id, l.transaction_id, l.amount, l.status, l.transaction_time, l.updated_at, l.order_date,
           CAST(NULL AS VARCHAR) AS customer_name, CAST(NULL AS VARCHAR) AS province,
           CAST(NULL AS TIMESTAMPTZ) AS created_at
    FROM latest l
    WHERE NOT EXISTS (SELECT 1 FROM customer_records c WHERE c.customer_id = l.customer_id)
)
SELECT customer_id, count(*) AS n_tx,
       CAST(sum(CAST(amount AS DECIMAL(38, 2))) AS DOUBLE) AS total_amount,
       min(transaction_time) AS first_time, max(transaction_time) AS last_time
FROM unmapped GROUP BY customer_id
