-- Customer ids listed more than once.
SELECT customer_id, count(*) AS rows, count(DISTINCT (customer_name, province, created_at)) AS distinct_rows
FROM customer_records GROUP BY customer_id HAVING count(*) > 1
