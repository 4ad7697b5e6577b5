-- What joining raw orders to stored customer rows keeps and loses.
WITH facts AS (SELECT CASE WHEN trim(customer_id, ' ') = '' THEN NULL ELSE customer_id END AS customer_id FROM transaction_records),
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
