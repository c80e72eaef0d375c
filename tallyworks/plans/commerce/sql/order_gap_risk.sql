-- uses: clean_orders
SELECT customer_id, order_date, previous_order_date, tenths / 10 AS days_gap,
       if(avg(tenths) OVER (PARTITION BY customer_id) > 300, 'At Risk', 'Active') AS status_flag
FROM (
    SELECT *, lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date)
               AS previous_order_date,
           round(date_diff('second', previous_order_date, order_date) / 8640) AS tenths
    FROM clean_orders WHERE customer_id <> 'UNKNOWN' AND order_date IS NOT NULL
)
WHERE tenths IS NOT NULL
