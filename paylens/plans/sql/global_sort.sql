-- All rows ordered by amount descending with positions.
SELECT row_number() OVER (
           ORDER BY isnan(amount) DESC NULLS LAST, amount DESC NULLS LAST, transaction_id NULLS LAST,
                    updated_at DESC NULLS LAST, customer_id NULLS LAST, status NULLS LAST,
                    transaction_time NULLS LAST, order_date NULLS LAST) AS position,
       transaction_id, customer_id, amount, status, transaction_time, updated_at, order_date
FROM transaction_records
