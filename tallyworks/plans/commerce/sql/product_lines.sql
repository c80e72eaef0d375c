-- Each item that has an order and a listed product, with both.
-- uses: order_lines clean_products
SELECT * FROM order_lines JOIN clean_products USING (product_id)
