SELECT * FROM store_transactions
WHERE arrival_no IN (
    SELECT min(arrival_no) FROM store_transactions GROUP BY user_id, transaction_date
)
