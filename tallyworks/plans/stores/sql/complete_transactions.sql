SELECT * FROM store_transactions WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(price)
