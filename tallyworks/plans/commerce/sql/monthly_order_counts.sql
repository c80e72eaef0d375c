-- uses: clean_orders
SELECT strftime(order_date, '%Y-%m') AS order_month, count(*) AS total_orders
FROM clean_orders WHERE order_date >= DATE '2024-12-15' GROUP BY ALL
