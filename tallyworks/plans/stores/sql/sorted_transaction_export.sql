SELECT row_number() OVER (ORDER BY transaction_date DESC NULLS LAST, store_id NULLS FIRST,
                                   amount DESC NULLS LAST, arrival_no) AS sort_position,
       arrival_no, transaction_id, transaction_date, store_id, amount
FROM store_transactions
