SELECT product_id, price FROM store_transactions WHERE product_category = 'Electronics'
