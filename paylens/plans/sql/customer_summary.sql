-- Per-customer totals and latest transaction.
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
cust AS (SELECT DISTINCT * FROM customer_records),
mapped AS (
    SELECT l.customer_id, l.transaction_id, l.amount, l.status, l.transaction_time, l.updated_at, l.order_date,
           c.customer_name, c.province, c.created_at
    FROM latest l JOIN cust c ON l.customer_id = c.customer_id
)
SELECT g.customer_id, g.customer_name, g.province, g.total_transactions, g.total_amount,
       g.success_count, l.transaction_id AS latest_transaction_id, l.amount AS latest_amount,
       l.status AS latest_status, l.transaction_time AS latest_transaction_time
FROM (SELECT customer_id, customer_name, province,
             count(transaction_id) AS total_transactions,
             CAST(sum(CAST(amount AS DECIMAL(38, 2))) AS DOUBLE) AS total_amount,
             count(*) FILTER (WHERE status = 'SUCCESS') AS success_count
      FROM mapped GROUP BY customer_id, customer_name, province) g
JOIN (SELECT * FROM (
          SELECT customer_id, transaction_id, amount, status, transaction_time,
                 row_number() OVER (PARTITION BY customer_id
                                    ORDER BY transaction_time DESC NULLS LAST, transaction_id DESC NULLS LAST) AS rn
          FROM mapped)
      WHERE rn = 1) l
  ON g.customer_id = l.customer_id
