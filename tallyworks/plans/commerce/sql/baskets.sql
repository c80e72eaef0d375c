-- Each order's distinct listed products, with the number of orders that hold the product.
-- uses: product_lines
SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS orders
FROM product_lines GROUP BY order_id, product_id
