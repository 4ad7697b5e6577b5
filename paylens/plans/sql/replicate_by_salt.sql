-- Each distinct customer row once per salt value.
WITH cust AS (SELECT DISTINCT * FROM customer_records)
SELECT c.*, CAST(s.salt AS INTEGER) AS salt
FROM cust c, range(8) s(salt)
