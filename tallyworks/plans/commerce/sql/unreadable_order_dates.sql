-- uses: clean_orders
SELECT nullif(raw.order_date, '') AS raw_order_date, count(*) AS n_rows
FROM shop_orders raw JOIN clean_orders clean USING (order_id)
WHERE clean.order_date IS NULL
GROUP BY ALL
