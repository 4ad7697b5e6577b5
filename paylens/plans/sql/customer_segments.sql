-- Each paying customer scored by the share of customers with a smaller value.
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
master AS (
    WITH stored AS (
        SELECT DISTINCT * FROM customer_records
    ),
    spelled AS (
        SELECT *, nullif(trim(nfc_normalize(province), ' '), '') AS spelling FROM stored
    ),
    places AS (
        SELECT lower(spelling) AS place, spelling AS name FROM spelled WHERE spelling IS NOT NULL
        GROUP BY spelling
        QUALIFY row_number() OVER (PARTITION BY lower(spelling) ORDER BY count(*) DESC, spelling) = 1
    ),
    records AS (
        SELECT *, count(*) OVER (PARTITION BY customer_id) AS registrations,
               row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC NULLS LAST, province DESC NULLS LAST,
                                  customer_name DESC NULLS LAST) AS rn
        FROM spelled
    )
    SELECT customer_id, nullif(trim(nfc_normalize(customer_name), ' '), '') AS customer_name, name AS province,
           created_at, registrations
    FROM records LEFT JOIN places ON lower(spelling) = place
    WHERE rn = 1
),
paid AS (
    SELECT customer_id, any_value(province) AS province, max(transaction_time) AS last_payment, count(*) AS payments,
           sum(amount::DECIMAL(38, 2))::DOUBLE AS total_amount
    FROM payments JOIN master USING (customer_id)
    WHERE transaction_time IS NOT NULL
    GROUP BY customer_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY last_payment) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY payments) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_amount) - 1) // count(*) OVER ())::INTEGER AS amount_score
FROM paid
