-- uses: baskets
WITH RECURSIVE links AS (
    SELECT a.product_id AS here, b.product_id AS there
    FROM baskets a JOIN baskets b USING (order_id)
    GROUP BY here, there
    HAVING count(*) >= 3 AND count(*) * 20 >= max(greatest(a.orders, b.orders))
), reach AS (
    SELECT product_id, product_id AS reached FROM shop_products
    UNION
    SELECT product_id, there FROM reach JOIN links ON reached = here
)
SELECT product_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY product_id
