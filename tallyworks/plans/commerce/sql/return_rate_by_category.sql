-- uses: product_lines
SELECT *, round((100 * returned_items / nullif(total_items, 0))::DECIMAL(38,10), 2)::DOUBLE
           AS return_rate_pct
FROM (
    SELECT category,
           coalesce(sum(-quantity::BIGINT) FILTER (quantity < 0), 0)::BIGINT AS returned_items,
           sum(abs(quantity::BIGINT))::BIGINT AS total_items
    FROM product_lines GROUP BY category
)
