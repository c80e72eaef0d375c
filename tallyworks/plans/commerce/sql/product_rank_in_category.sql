-- uses: product_lines
SELECT category, product_name, round(sum(revenue), 2)::DOUBLE AS total_revenue,
       (dense_rank() OVER (PARTITION BY category ORDER BY sum(revenue) DESC NULLS LAST))::INTEGER
           AS rank_in_category
FROM product_lines GROUP BY category, product_name
