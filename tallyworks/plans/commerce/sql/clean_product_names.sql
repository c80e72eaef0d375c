-- uses: clean_products
SELECT * REPLACE (nullif(product_id, '') AS product_id) FROM clean_products
