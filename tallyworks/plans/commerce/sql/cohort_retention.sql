-- uses: named_orders
SELECT strftime(registration_date, '%Y-%m') AS cohort_month,
       count(DISTINCT customer_id) AS cohort_size,
       count(DISTINCT customer_id) FILTER (later = 0) AS month_0,
       count(DISTINCT customer_id) FILTER (later = 1) AS month_1,
       round((100 * month_1 / cohort_size)::DECIMAL(38,10), 2)::DOUBLE AS month_1_retention_pct,
       count(DISTINCT customer_id) FILTER (later = 2) AS month_2,
       round((100 * month_2 / cohort_size)::DECIMAL(38,10), 2)::DOUBLE AS month_2_retention_pct,
       count(DISTINCT customer_id) FILTER (later = 3) AS month_3,
       round((100 * month_3 / cohort_size)::DECIMAL(38,10), 2)::DOUBLE AS month_3_retention_pct
FROM (
    SELECT customer_id, registration_date,
           date_diff('month', registration_date, order_date::DATE) AS later
    FROM shop_customers
    LEFT JOIN (FROM named_orders WHERE status <> 'CANCELLED') USING (customer_id)
)
GROUP BY cohort_month HAVING count(later) > 0
