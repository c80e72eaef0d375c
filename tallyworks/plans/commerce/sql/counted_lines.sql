-- The dated orders that are not cancelled, once per item, or once if they have none.
-- uses: clean_orders order_lines
SELECT o.order_id, o.customer_id, o.order_date::DATE AS order_day, l.revenue
FROM clean_orders o LEFT JOIN order_lines l USING (order_id)
WHERE o.status <> 'CANCELLED' AND o.order_date IS NOT NULL
