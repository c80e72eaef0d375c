-- uses: product_lines
SELECT product_id, product_name, sum(quantity)::BIGINT AS net_quantity
FROM product_lines GROUP BY product_id, product_name HAVING sum(quantity) < 0
