-- uses: order_lines
SELECT customer_id, sum(revenue) AS value
FROM order_lines WHERE customer_id <> 'UNKNOWN' GROUP BY customer_id
