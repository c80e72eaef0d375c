SELECT *, 'discount_out_of_range' AS rule_name
FROM shop_order_items WHERE discount_percent < 0 OR discount_percent > 100
UNION ALL
SELECT *, 'zero_quantity' FROM shop_order_items WHERE quantity = 0
