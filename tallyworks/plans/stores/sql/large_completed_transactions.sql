SELECT * FROM store_transactions WHERE status = 'Completed' AND amount > 1000
