-- uses: baskets
WITH shares AS (
    SELECT *, count(DISTINCT order_id) OVER () AS total, orders / total AS share FROM baskets
), pairs AS (
    SELECT order_id, a.product_id AS product_a, b.product_id AS product_b,
           a.total * a.share * b.share AS expected
    FROM shares a JOIN shares b USING (order_id)
    WHERE a.product_id < b.product_id
    QUALIFY count(*) OVER (PARTITION BY a.product_id, b.product_id) >= 5
)
SELECT product_a, product_b, NULL::VARCHAR AS product_c, count(*) AS order_count,
       count(*) / any_value(expected) AS lift
FROM pairs GROUP BY product_a, product_b
UNION ALL
SELECT product_a, product_b, c.product_id, count(*), count(*) / any_value(expected * c.share)
FROM pairs JOIN shares c USING (order_id)
WHERE product_b < c.product_id
GROUP BY product_a, product_b, c.product_id HAVING count(*) >= 5
