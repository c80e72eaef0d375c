-- uses: clean_catalog
SELECT count(*) AS total_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_catalog)) AS surplus_rows,
       count(*) - (SELECT count(*) FROM clean_catalog) AS surplus_rows_after_fill,
       (SELECT count(*)
        FROM (SELECT 1 FROM product_catalog GROUP BY product_id HAVING count(*) > 1))
           AS repeated_product_ids
FROM product_catalog
