-- uses: counted_lines
WITH periods AS (
    SELECT 'daily' AS report_type, order_day AS period_start, order_day AS period_end
    FROM counted_lines
    UNION
    SELECT 'weekly', date_trunc('week', order_day)::DATE, date_trunc('week', order_day)::DATE + 6
    FROM counted_lines
    UNION
    SELECT 'monthly', date_trunc('month', order_day)::DATE, last_day(order_day) FROM counted_lines
), covered AS (
    SELECT *, order_day >= period_start AS own
    FROM periods JOIN counted_lines
      ON order_day BETWEEN period_start - (period_end - period_start + 1)::INTEGER AND period_end
)
SELECT report_type, period_start, period_end,
       count(DISTINCT order_id) FILTER (own) AS total_orders,
       count(DISTINCT customer_id) FILTER (own) AS unique_customers,
       round(coalesce(sum(revenue) FILTER (own), 0), 2)::DOUBLE AS total_revenue,
       count(DISTINCT order_id) FILTER (NOT own) AS prev_total_orders,
       count(DISTINCT customer_id) FILTER (NOT own) AS prev_unique_customers,
       round(coalesce(sum(revenue) FILTER (NOT own), 0), 2)::DOUBLE AS prev_total_revenue
FROM covered GROUP BY ALL
