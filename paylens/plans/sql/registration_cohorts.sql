-- Per month of registration and month of payment: who paid, their share of the cohort, and how much.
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
payments AS (
    SELECT *, strftime(transaction_time, '%Y-%m') AS month FROM latest WHERE status = 'SUCCESS'
),
cohorts AS (
    SELECT customer_id, strftime(min(created_at), '%Y-%m') AS cohort FROM customer_records
    GROUP BY customer_id HAVING min(created_at) IS NOT NULL
),
sizes AS (
    SELECT cohort, count(*) AS cohort_customers FROM cohorts GROUP BY cohort
)
SELECT cohort, month,
       date_diff('month', strptime(cohort || '-01', '%Y-%m-%d'), strptime(month || '-01', '%Y-%m-%d'))::INTEGER AS months_since,
       cohort_customers, count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / cohort_customers AS retained, sum(amount::DECIMAL(38, 2))::DOUBLE AS total_amount
FROM payments JOIN cohorts USING (customer_id) JOIN sizes USING (cohort)
WHERE month >= cohort
GROUP BY cohort, month, cohort_customers
