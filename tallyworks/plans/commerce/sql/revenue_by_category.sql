-- uses: product_lines
SELECT category, round(sum(revenue), 2)::DOUBLE AS total_revenue
FROM product_lines GROUP BY category
