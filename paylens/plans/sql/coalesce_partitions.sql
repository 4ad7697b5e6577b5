-- Every transaction row unchanged.
SELECT * FROM transaction_records
