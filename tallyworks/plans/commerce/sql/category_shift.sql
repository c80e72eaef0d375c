-- uses: product_lines
SELECT customer_id,
       first(category ORDER BY order_date, item_id) AS first_category,
       last(category ORDER BY order_date, item_id) AS last_category,
       if(first_category = last_category, 'No', 'Yes') AS category_shift
FROM product_lines WHERE customer_id <> 'UNKNOWN' AND order_date IS NOT NULL
GROUP BY customer_id
