-- uses: order_lines
SELECT region_code, order_day, round(sum(revenue), 2)::DOUBLE AS daily_revenue,
       round(sum(sum(revenue)) OVER (PARTITION BY region_code ORDER BY order_day), 2)::DOUBLE
           AS running_total
FROM (SELECT *, order_date::DATE AS order_day FROM order_lines WHERE order_date IS NOT NULL)
GROUP BY region_code, order_day
