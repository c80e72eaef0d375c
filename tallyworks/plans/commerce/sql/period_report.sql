-- uses: counted_lines
WITH figures AS (
    SELECT is_current,
           unnest(['total_orders', 'unique_customers', 'total_revenue']) AS metric,
           unnest([count(DISTINCT order_id), count(DISTINCT customer_id),
                   coalesce(sum(revenue), 0)]) AS value
    FROM (VALUES (true, DATE '2025-03-01', DATE '2025-03-31'),
                 (false, DATE '2025-01-29', DATE '2025-02-28'))
         periods(is_current, first_day, last_day)
    LEFT JOIN counted_lines ON order_day BETWEEN first_day AND last_day
    GROUP BY is_current
)
SELECT metric, round(c.value, 2)::DOUBLE AS current_value,
       round(p.value, 2)::DOUBLE AS previous_value,
       CASE WHEN p.value > 0 THEN round((100 * (c.value - p.value) / p.value)::DECIMAL(38,10), 1)
            ELSE 0 END::DOUBLE AS change_pct
FROM figures c JOIN figures p USING (metric)
WHERE c.is_current AND NOT p.is_current
