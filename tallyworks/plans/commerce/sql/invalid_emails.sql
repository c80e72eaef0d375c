SELECT customer_id, nullif(email, '') AS email,
       CASE WHEN contains(email, '@') THEN 'Missing domain' ELSE 'Missing @ symbol' END AS reason
FROM shop_customers
WHERE email IS NULL OR split_part(email, '@', 2) = '' OR email LIKE '%@'
