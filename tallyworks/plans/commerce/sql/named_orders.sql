-- The orders that name a customer, even one whose id is UNKNOWN.
-- uses: clean_orders
SELECT * FROM clean_orders SEMI JOIN shop_orders USING (order_id, customer_id)
