-- uses: product_lines
SELECT a.product_id AS product_a, a.product_name AS product_a_name,
       b.product_id AS product_b, b.product_name AS product_b_name,
       count(*) AS times_bought_together
FROM product_lines a JOIN product_lines b USING (order_id)
WHERE a.product_id < b.product_id
GROUP BY ALL
