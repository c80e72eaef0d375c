-- uses: product_lines
SELECT (row_number() OVER (ORDER BY sum(revenue) DESC NULLS LAST, product_id))::INTEGER
           AS product_rank,
       product_name, sum(quantity)::BIGINT AS total_quantity,
       round(sum(revenue), 2)::DOUBLE AS product_revenue
FROM product_lines
WHERE status <> 'CANCELLED' AND strftime(order_date, '%Y-%m') = '2025-03'
GROUP BY product_id, product_name
QUALIFY product_rank <= 3
