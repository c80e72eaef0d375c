-- Each item that has an order, with that order and the item's revenue.
-- uses: clean_orders
SELECT *, quantity::DECIMAL(20,0) * unit_price * (100 - discount_percent) * 0.01 AS revenue
FROM shop_order_items JOIN clean_orders USING (order_id)
