-- Row counts through the cleaning stages.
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
)
SELECT (SELECT count(*) FROM transaction_records) AS raw_rows,
       (SELECT count(*) FROM transaction_records) - (SELECT count(*) FROM valid) AS rejected_rows,
       (SELECT count(*) FROM valid) AS valid_rows,
       (SELECT count(*) FROM valid) - (SELECT count(*) FROM latest) AS duplicates_removed,
       (SELECT count(*) FROM latest) AS latest_rows,
       (SELECT count(*) FROM latest l WHERE EXISTS (SELECT 1 FROM customer_records c WHERE c.customer_id = l.customer_id))
           AS mapped_facts,
       (SELECT count(*) FROM latest l WHERE NOT EXISTS (SELECT 1 FROM customer_records c WHERE c.customer_id = l.customer_id))
           AS unmapped_facts
