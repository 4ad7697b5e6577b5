-- Transactions above 1,000 with the amount in thousands.
SELECT customer_id, amount, amount / 1000 AS amount_k
FROM transaction_records WHERE amount > 1000 AND NOT isnan(amount)
