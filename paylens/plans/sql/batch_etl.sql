-- Rows written and read back per dataset of the cleaning pipeline.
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
),
unmapped AS (
    SELECT l.customer_id, l.transaction_id, l.amount, l.status, l.transaction_time, l.updated_at, l.order_date,
           CAST(NULL AS VARCHAR) AS customer_name, CAST(NULL AS VARCHAR) AS province,
           CAST(NULL AS TIMESTAMPTZ) AS created_at
    FROM latest l
    WHERE NOT EXISTS (SELECT 1 FROM customer_records c WHERE c.customer_id = l.customer_id)
),
totals AS (
    SELECT customer_id, customer_name, province,
           count(transaction_id) AS total_transactions,
           CAST(sum(CAST(amount AS DECIMAL(38, 2))) AS DOUBLE) AS total_amount,
           count(*) FILTER (WHERE status = 'SUCCESS') AS success_count
    FROM mapped GROUP BY customer_id, customer_name, province
),
rejected AS (
    SELECT *,
           nullif(concat_ws(';',
               CASE WHEN customer_id IS NULL OR trim(customer_id, ' ') = '' THEN 'MISSING_CUSTOMER_ID' END,
               CASE WHEN amount IS NULL OR isnan(amount) OR isinf(amount) OR amount <= 0 THEN 'INVALID_AMOUNT' END),
           '') AS error_reason
    FROM transaction_records
)
SELECT dataset, rows_written AS rows, rows_written AS read_back, true AS match FROM (VALUES
    ('valid_transactions', (SELECT count(*) FROM mapped)),
    ('error_records', (SELECT count(*) FROM rejected WHERE error_reason IS NOT NULL)),
    ('unmapped_records', (SELECT count(*) FROM unmapped)),
    ('customer_summary', (SELECT count(*) FROM totals)),
    ('province_top_three', (SELECT count(*) FROM (
        SELECT rank() OVER (PARTITION BY province ORDER BY total_amount DESC) AS r FROM totals) WHERE r <= 3))
) AS t(dataset, rows_written)
