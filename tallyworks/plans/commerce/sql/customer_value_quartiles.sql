-- uses: lifetime_revenue
SELECT customer_id, round(value, 2)::DOUBLE AS total_value,
       (ntile(4) OVER (ORDER BY value DESC NULLS LAST, customer_id))::INTEGER AS quartile,
       ['Platinum', 'Gold', 'Silver', 'Bronze'][quartile] AS quartile_label
FROM lifetime_revenue
