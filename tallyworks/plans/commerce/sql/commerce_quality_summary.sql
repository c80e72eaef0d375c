-- uses: clean_orders clean_products invalid_emails orphan_order_items
SELECT 'missing_customer_ids' AS check_name, count(*) AS n_rows
FROM shop_orders WHERE coalesce(customer_id, '') = ''
UNION ALL
SELECT 'dates_repaired', count(*)
FROM shop_orders raw JOIN clean_orders clean USING (order_id)
WHERE contains(raw.order_date, strftime(clean.order_date, '%d-%m-%Y'))
UNION ALL
SELECT 'names_changed', count(*)
FROM shop_products raw JOIN clean_products clean USING (product_id)
WHERE raw.product_name <> '' AND raw.product_name IS DISTINCT FROM clean.product_name
UNION ALL
SELECT 'invalid_emails', count(*) FROM invalid_emails
UNION ALL
SELECT 'orphan_items', count(*) FROM orphan_order_items
