SELECT product_category, avg(amount) AS avg_sale_amount
FROM store_transactions WHERE region = 'West' AND product_category IS NOT NULL GROUP BY ALL
