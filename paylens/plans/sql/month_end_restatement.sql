-- Revenue per month and province as known when the month closed, and as known now.
WITH valid AS (
    SELECT * FROM transaction_records
    WHERE NOT (customer_id IS NULL OR trim(customer_id, ' ') = '')
      AND amount IS NOT NULL AND NOT isnan(amount) AND NOT isinf(amount) AND amount > 0
),
months AS (
    SELECT DISTINCT substr(order_date, 1, 7) AS month FROM valid WHERE try_strptime(order_date, '%Y-%m-%d') IS NOT NULL
),
views AS (
    SELECT month, 'closed' AS view, CAST(strptime(month || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH AS TIMESTAMP) AT TIME ZONE 'UTC' AS until FROM months
    UNION ALL SELECT month, 'current', NULL FROM months
),
known AS (
    SELECT month, view, valid.* FROM views JOIN valid ON until IS NULL OR updated_at IS NULL OR updated_at < until
    QUALIFY row_number() OVER (
        PARTITION BY month, view, transaction_id
        ORDER BY updated_at DESC NULLS LAST, transaction_time DESC NULLS LAST, amount DESC NULLS LAST,
                 status DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST) = 1
),
figures AS (
    SELECT month, view, province, CAST(amount AS DECIMAL(38, 2)) AS amount, status = 'SUCCESS' AS success
    FROM known JOIN (SELECT DISTINCT * FROM customer_records) USING (customer_id)
    WHERE substr(order_date, 1, 7) = month AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL
),
totals AS (
    SELECT month, province,
           count(*) FILTER (WHERE view = 'closed') AS closed_tx,
           coalesce(sum(amount) FILTER (WHERE view = 'closed'), 0) AS closed_amount,
           count(*) FILTER (WHERE view = 'closed' AND success) AS closed_success,
           count(*) FILTER (WHERE view = 'current') AS current_tx,
           coalesce(sum(amount) FILTER (WHERE view = 'current'), 0) AS current_amount,
           count(*) FILTER (WHERE view = 'current' AND success) AS current_success
    FROM figures GROUP BY month, province
)
SELECT month, province, closed_tx, CAST(closed_amount AS DOUBLE) AS closed_amount, closed_success,
       current_tx, CAST(current_amount AS DOUBLE) AS current_amount, current_success,
       CAST(current_amount - closed_amount AS DOUBLE) AS amount_change
FROM totals
