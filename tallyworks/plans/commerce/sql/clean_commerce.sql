-- uses: order_lines clean_products
SELECT item_id, order_id, product_id, quantity, unit_price, discount_percent,
       customer_id, order_date, product_name
FROM order_lines LEFT JOIN clean_products USING (product_id)
