-- uses: order_lines
SELECT month_str, if(spend > 10000, 'High', if(spend >= 5000, 'Medium', 'Low')) AS customer_segment,
       count(*) AS customer_count
FROM (
    SELECT customer_id, strftime(order_date, '%Y-%m') AS month_str, sum(revenue) AS spend
    FROM order_lines WHERE customer_id <> 'UNKNOWN' AND order_date IS NOT NULL GROUP BY ALL
)
GROUP BY ALL
