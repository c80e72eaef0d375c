-- uses: order_lines
SELECT nullif(customer_type, '') AS customer_type, nullif(category, '') AS category,
       'Q1''s :end ?; --' AS label, count(DISTINCT order_id) AS order_count, count(*) AS line_count,
       round(sum(revenue), 2)::DOUBLE AS revenue
FROM order_lines
LEFT JOIN shop_customers USING (customer_id)
LEFT JOIN shop_products USING (product_id)
WHERE order_date::DATE BETWEEN '2025-03-01' AND '2025-03-31' AND status <> 'CANCELLED'
GROUP BY 1, 2
