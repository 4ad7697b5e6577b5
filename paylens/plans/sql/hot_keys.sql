-- The five most frequent customer references.
SELECT customer_id, count(*) AS rows, count(*) / (SELECT count(*) FROM transaction_records) AS share
FROM transaction_records GROUP BY customer_id
ORDER BY rows DESC, customer_id NULLS FIRST LIMIT 5
