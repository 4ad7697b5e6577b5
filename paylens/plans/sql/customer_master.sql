-- One cleaned row per customer id; a place has its most frequent spelling throughout.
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
