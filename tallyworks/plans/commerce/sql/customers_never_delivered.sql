SELECT customer_id, nullif(customer_name, '') AS customer_name
FROM shop_customers
WHERE customer_id IN (
    SELECT customer_id FROM shop_orders WHERE customer_id NOT IN ('', 'UNKNOWN')
    EXCEPT
    SELECT customer_id FROM shop_orders WHERE status = 'DELIVERED'
)
