-- uses: lifetime_revenue
SELECT customer_id, round(value, 2)::DOUBLE AS revenue,
       round(so_far, 2)::DOUBLE AS cumulative_revenue,
       round((100 * so_far / nullif(total, 0))::DECIMAL(38,10), 2)::DOUBLE AS cumulative_percent
FROM (
    SELECT *, sum(value) OVER (ORDER BY value DESC NULLS LAST) AS so_far,
           sum(value) OVER () AS total
    FROM lifetime_revenue
)
