-- uses: revenue_by_category top_customers monthly_order_counts customers_never_delivered
-- uses: net_returned_products return_rate_by_category regional_running_revenue
-- uses: product_rank_in_category order_gap_risk monthly_spend_segments customer_value_quartiles
-- uses: revenue_year_over_year category_shift revenue_concentration cohort_retention
-- uses: products_bought_together
SELECT * FROM (VALUES
    (1, 'revenue_by_category', (SELECT count(*) FROM revenue_by_category)),
    (2, 'top_customers', (SELECT count(*) FROM top_customers)),
    (3, 'monthly_order_counts', (SELECT count(*) FROM monthly_order_counts)),
    (4, 'customers_never_delivered', (SELECT count(*) FROM customers_never_delivered)),
    (5, 'net_returned_products', (SELECT count(*) FROM net_returned_products)),
    (6, 'return_rate_by_category', (SELECT count(*) FROM return_rate_by_category)),
    (7, 'regional_running_revenue', (SELECT count(*) FROM regional_running_revenue)),
    (8, 'product_rank_in_category', (SELECT count(*) FROM product_rank_in_category)),
    (9, 'order_gap_risk', (SELECT count(*) FROM order_gap_risk)),
    (10, 'monthly_spend_segments', (SELECT count(*) FROM monthly_spend_segments)),
    (11, 'customer_value_quartiles', (SELECT count(*) FROM customer_value_quartiles)),
    (12, 'revenue_year_over_year', (SELECT count(*) FROM revenue_year_over_year)),
    (13, 'category_shift', (SELECT count(*) FROM category_shift)),
    (14, 'revenue_concentration', (SELECT count(*) FROM revenue_concentration)),
    (15, 'cohort_retention', (SELECT count(*) FROM cohort_retention)),
    (16, 'products_bought_together', (SELECT count(*) FROM products_bought_together))
) results(analysis_no, analysis_name, row_count)
