-- uses: counted_lines
SELECT period_name, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers,
       round(coalesce(sum(revenue), 0), 2)::DOUBLE AS total_revenue
FROM (VALUES ('day', DATE '2025-03-14', DATE '2025-03-14'),
             ('week', DATE '2025-03-10', DATE '2025-03-16'),
             ('month', DATE '2025-03-01', DATE '2025-03-31'),
             ('year', DATE '2025-01-01', DATE '2025-12-31'),
             ('before_launch', DATE '2020-01-01', DATE '2020-01-31'))
     periods(period_name, first_day, last_day)
LEFT JOIN counted_lines ON order_day BETWEEN first_day AND last_day
GROUP BY period_name
