-- uses: order_lines named_orders
SELECT customer_id, nullif(customer_name, '') AS customer_name,
       round(sum(revenue), 2)::DOUBLE AS total_order_value
FROM order_lines SEMI JOIN named_orders USING (order_id) JOIN shop_customers USING (customer_id)
GROUP BY ALL
ORDER BY total_order_value DESC NULLS LAST, customer_id
LIMIT 10
