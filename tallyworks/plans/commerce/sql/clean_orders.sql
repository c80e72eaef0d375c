SELECT order_id,
       coalesce(nullif(customer_id, ''), 'UNKNOWN') AS customer_id,
       CASE WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(bare, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d') THEN try_strptime(bare, '%Y-%m-%d')
            WHEN regexp_full_match(bare, '\d\d-\d\d-\d{4}') THEN try_strptime(bare, '%d-%m-%Y')
       END AS order_date,
       nullif(status, '') AS status,
       nullif(region_code, '') AS region_code
FROM (SELECT *, regexp_replace(order_date, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS bare FROM shop_orders)
