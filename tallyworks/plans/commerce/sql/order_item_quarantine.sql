-- uses: clean_orders
SELECT item_id, CASE WHEN faults = '' THEN 'accepted' ELSE 'quarantined' END AS verdict,
       nullif(faults, '') AS reasons
FROM (
    SELECT item_id, concat_ws(',',
        CASE WHEN o.order_id IS NULL THEN 'missing_order' END,
        CASE WHEN i.product_id <> '' AND p.product_id IS NULL THEN 'missing_product' END,
        CASE WHEN discount_percent NOT BETWEEN 0 AND 100 THEN 'discount_out_of_range' END,
        CASE WHEN quantity = 0 THEN 'zero_quantity' END,
        CASE WHEN order_date > TIMESTAMP '2025-12-15 12:00:00' THEN 'future_order' END) AS faults
    FROM shop_order_items i
    LEFT JOIN clean_orders o ON o.order_id = i.order_id
    LEFT JOIN shop_products p ON p.product_id = i.product_id
)
