-- uses: order_lines
WITH months AS (
    SELECT date_trunc('month', order_date) AS first_day, sum(revenue) AS amount
    FROM order_lines WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT year(first_day)::INTEGER AS year, month(first_day)::INTEGER AS month,
       round(amount, 2)::DOUBLE AS revenue, round(earlier, 2)::DOUBLE AS prev_year_revenue,
       round((100 * (amount - earlier) / nullif(earlier, 0))::DECIMAL(38,10), 2)::DOUBLE
           AS yoy_growth_percent
FROM (
    SELECT *, (SELECT amount FROM months WHERE first_day = m.first_day - INTERVAL 1 YEAR) AS earlier
    FROM months m
)
