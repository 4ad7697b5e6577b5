-- Distinct customer references.
SELECT DISTINCT customer_id FROM transaction_records
