SELECT * FROM store_transactions WHERE region = 'North' OR priority = 'High'
