-- uses: clean_orders clean_products order_lines
WITH filled AS (
    SELECT 'shop_customers' AS table_name, count(*) AS row_count, [
        ('customer_id', 'string', count(nullif(customer_id, ''))),
        ('customer_name', 'string', count(nullif(customer_name, ''))),
        ('email', 'string', count(nullif(email, ''))),
        ('registration_date', 'date', count(registration_date)),
        ('customer_type', 'string', count(nullif(customer_type, '')))] AS fields
    FROM shop_customers
    UNION ALL
    SELECT 'shop_products', count(*), [
        ('product_id', 'string', count(nullif(product_id, ''))),
        ('product_name', 'string', count(product_name)),
        ('category', 'string', count(category)),
        ('subcategory', 'string', count(subcategory)),
        ('cost_price', 'decimal(12,2)', count(cost_price))]
    FROM clean_products
    UNION ALL
    SELECT 'shop_orders', count(*), [
        ('order_id', 'string', count(nullif(order_id, ''))),
        ('customer_id', 'string', count(nullif(customer_id, ''))),
        ('order_date', 'timestamp_ntz', count(order_date)),
        ('status', 'string', count(status)),
        ('region_code', 'string', count(region_code))]
    FROM clean_orders
    UNION ALL
    SELECT 'shop_order_items', count(*), [
        ('item_id', 'string', count(nullif(item_id, ''))),
        ('order_id', 'string', count(nullif(order_id, ''))),
        ('product_id', 'string', count(nullif(product_id, ''))),
        ('quantity', 'int', count(quantity)),
        ('unit_price', 'decimal(12,2)', count(unit_price)),
        ('discount_percent', 'decimal(5,2)', count(discount_percent))]
    FROM order_lines
)
SELECT table_name, field[1] AS column_name, place::INTEGER AS column_position,
       field[2] AS data_type, row_count, field[3] AS non_null_count
FROM (SELECT *, unnest(fields) AS field, generate_subscripts(fields, 1) AS place FROM filled)
