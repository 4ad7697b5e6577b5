-- Each customer's valid rows numbered by amount descending.
WITH valid AS (
    SELECT * FROM transaction_records
    WHERE NOT (customer_id IS NULL OR trim(customer_id, ' ') = '')
      AND amount IS NOT NULL AND NOT isnan(amount) AND NOT isinf(amount) AND amount > 0
)
SELECT transaction_id, customer_id, amount, status, transaction_time, updated_at, order_date, CAST(row_number() OVER (
           PARTITION BY customer_id
           ORDER BY amount DESC NULLS LAST, transaction_id NULLS LAST, updated_at DESC NULLS LAST,
                    status NULLS LAST, transaction_time NULLS LAST, order_date NULLS LAST) AS INTEGER) AS rn
FROM valid
