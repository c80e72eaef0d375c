-- uses: clean_orders
SELECT order_id, raw.order_date AS raw_order_date, clean.order_date
FROM shop_orders raw JOIN clean_orders clean USING (order_id)
WHERE clean.order_date > TIMESTAMP '2025-12-15 12:00:00'
