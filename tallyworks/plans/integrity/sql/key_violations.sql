WITH primary_keys AS (
    SELECT 'shop_customers' AS table_name, 'customer_id' AS column_name, customer_id AS key_value
    FROM shop_customers
    UNION ALL SELECT 'shop_products', 'product_id', product_id FROM shop_products
    UNION ALL SELECT 'shop_orders', 'order_id', order_id FROM shop_orders
    UNION ALL SELECT 'shop_order_items', 'item_id', item_id FROM shop_order_items
    UNION ALL SELECT 'enrolment_activity', 'enrolment_id', enrolment_id FROM enrolment_activity
    UNION ALL SELECT 'learners', 'learner_id', learner_id FROM learners
    UNION ALL SELECT 'courses', 'course_id', course_id FROM courses
    UNION ALL SELECT 'instructors', 'instructor_id', instructor_id FROM instructors
), foreign_keys AS (
    SELECT 'shop_order_items' AS table_name, 'order_id' AS column_name, order_id AS key_value
    FROM shop_order_items
    UNION ALL SELECT 'shop_order_items', 'product_id', product_id FROM shop_order_items
    UNION ALL SELECT 'enrolment_activity', 'learner_id', learner_id FROM enrolment_activity
    UNION ALL SELECT 'enrolment_activity', 'course_id', course_id FROM enrolment_activity
    UNION ALL SELECT 'courses', 'instructor_id', instructor_id FROM courses
)
SELECT *, 'duplicate_key' AS violation, count(*) AS n_rows
FROM primary_keys GROUP BY ALL HAVING n_rows > 1
UNION ALL
SELECT *, 'missing_parent', count(*)
FROM foreign_keys ANTI JOIN primary_keys USING (column_name, key_value)
WHERE key_value <> '' GROUP BY ALL
