-- What joining latest valid facts to stored customer rows keeps and loses.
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
facts AS (SELECT * FROM latest),
m AS (
    SELECT f.customer_id, (SELECT count(*) FROM customer_records c WHERE c.customer_id = f.customer_id) AS k
    FROM facts f
),
a AS (
    SELECT count(*) AS fact_rows,
           (SELECT count(*) FROM customer_records) AS dimension_rows,
           count(*) FILTER (WHERE customer_id IS NULL) AS null_key_rows,
           CAST(sum(k) AS BIGINT) AS inner_rows,
           CAST(sum(greatest(k, 1)) AS BIGINT) AS left_rows,
           CAST(sum(k) AS BIGINT) AS mapped_rows,
           count(*) FILTER (WHERE k = 0) AS unmapped_rows
    FROM m
)
SELECT *, left_rows = fact_rows AS left_matches_facts, inner_rows = mapped_rows AS inner_matches_mapped,
       inner_rows + unmapped_rows = fact_rows AS counts_add_up
FROM a
