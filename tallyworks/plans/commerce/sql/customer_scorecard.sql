-- uses: customer_value_quartiles order_gap_risk category_shift
-- uses: customers_never_delivered invalid_emails named_orders
SELECT customer_id,
       (SELECT count(*) FROM named_orders o WHERE o.customer_id = c.customer_id) AS total_orders,
       total_value, quartile_label, status_flag, shifts.category_shift,
       customer_id IN (SELECT customer_id FROM customers_never_delivered) AS never_delivered,
       customer_id IN (SELECT customer_id FROM invalid_emails) AS invalid_email
FROM shop_customers c
LEFT JOIN customer_value_quartiles USING (customer_id)
LEFT JOIN (SELECT DISTINCT customer_id, status_flag FROM order_gap_risk) USING (customer_id)
LEFT JOIN category_shift shifts USING (customer_id)
