"""Shop queries that run directly on a directory of raw tables.

The default dates match the standard reports; override them to report on other periods.
Queries write intermediate tables to a temporary warehouse. Use `jobs` to persist them.
"""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.cleaning import empty_text_to_null, find_orphans
from tallyworks.operators.quality import profile, union_all
from tallyworks.plans.commerce import (
    baskets,
    customers,
    exports,
    gaps,
    jobs,
    lapse,
    periods,
    products,
    quality,
    recommendations,
    trends,
)
from tallyworks.plans.commerce.periods import Period
from tallyworks.plans.commerce.shop import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PRODUCTS,
    TABLES,
    RawShop,
)
from tallyworks.sources.literal import create_literal_df
from tallyworks.sources.raw import read_raw
from tallyworks.sources.tables import Warehouse

REPORTING_DAY = date(2025, 12, 15)
CHECK_TIME = datetime(2025, 12, 15, 12, 0, 0)
PREDICTION_DAY = date(2025, 9, 1)
REPORTING_PERIOD = Period.parse("2025-03-01", "2025-03-31")
SUMMARY_PERIODS = {
    "day": Period.parse("2025-03-14", "2025-03-14"),
    "week": Period.parse("2025-03-10", "2025-03-16"),
    "month": REPORTING_PERIOD,
    "year": Period.parse("2025-01-01", "2025-12-31"),
    "before_launch": Period.parse("2020-01-01", "2020-01-31"),
}

# Orders, items and revenue by customer type and product category, with a caller-supplied label.
SEGMENT_SALES = """
    SELECT customer_type, category, :label AS label,
           count(DISTINCT order_id) AS order_count, count(*) AS line_count,
           double(round(sum(quantity * unit_price * (100 - discount_percent)) * 0.01, 2)) AS revenue
    FROM shop_order_items
    JOIN shop_orders USING (order_id)
    LEFT JOIN shop_customers USING (customer_id)
    LEFT JOIN shop_products USING (product_id)
    WHERE order_date >= :start AND order_date < date_add(:end, 1) AND status <> :excluded
    GROUP BY customer_type, category
"""
SEGMENT_SALES_PARAMETERS = {
    "start": REPORTING_PERIOD.start,
    "end": REPORTING_PERIOD.end,
    "excluded": "CANCELLED",
    "label": "Q1's :end ?; --",
}


def commerce_full_run(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Run the pipeline end to end and return row counts for all sixteen saved analyses."""
    row_counts = jobs.run_pipeline(data_dir, Warehouse.temporary(spark, "shop"), as_of)
    return create_literal_df(
        spark,
        [
            (analysis_no, name, row_counts[name])
            for analysis_no, name in enumerate(row_counts, 1)
        ],
        "analysis_no int, analysis_name string, row_count bigint",
    )


def clean_commerce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned files and read back each item with its customer, date and product name."""
    warehouse = Warehouse.temporary(spark, "shop")
    jobs.write_cleaned_files(RawShop.in_folder(spark, data_dir), warehouse)
    return jobs.read_cleaned_files(warehouse).described_items()


def shop_export_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw exports and return the load outcome of each item record."""
    warehouse = Warehouse.temporary(spark, "shop")
    exports.load_exports(data_dir, warehouse)
    return exports.item_outcomes(warehouse)


def commerce_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the data quality report and return its five issue counts."""
    warehouse = Warehouse.temporary(spark, "shop")
    jobs.save_quality_report(RawShop.in_folder(spark, data_dir), warehouse)
    return warehouse.table("quality", "summary").read()


def order_item_quarantine(
    spark: SparkSession, data_dir: str, checked_at: datetime = CHECK_TIME
) -> DataFrame:
    """Split items into accepted and quarantined tables and return each item's validation result."""
    warehouse = Warehouse.temporary(spark, "shop")
    verdicts = jobs.quarantine_items(
        RawShop.in_folder(spark, data_dir), warehouse, checked_at
    )
    accepted, quarantined = (
        warehouse.table("validated", verdict)
        .read()
        .withColumn("verdict", F.lit(verdict))
        for verdict in verdicts
    )
    return accepted.unionByName(quarantined, allowMissingColumns=True).select(
        "item_id", "verdict", "reasons"
    )


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with missing customer IDs filled and dates parsed."""
    return RawShop.in_folder(spark, data_dir).orders


def clean_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with trimmed, title-cased names."""
    return empty_text_to_null(RawShop.in_folder(spark, data_dir).products)


def invalid_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with an invalid email address, along with the reason."""
    return quality.invalid_emails(read_raw(spark, data_dir, CUSTOMERS))


def orphan_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items with no matching order."""
    return find_orphans(
        read_raw(spark, data_dir, ITEMS), read_raw(spark, data_dir, ORDERS), "order_id"
    )


def item_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items with a discount outside 0 to 100 or a quantity of zero."""
    return quality.item_rule_violations(read_raw(spark, data_dir, ITEMS))


def future_dated_orders(
    spark: SparkSession, data_dir: str, checked_at: datetime = CHECK_TIME
) -> DataFrame:
    """Return orders dated after `checked_at`."""
    return quality.future_dated_orders(read_raw(spark, data_dir, ORDERS), checked_at)


def unreadable_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unparseable date strings that exclude orders from time-based analyses."""
    return quality.unreadable_order_dates(read_raw(spark, data_dir, ORDERS))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue per product category."""
    return products.revenue_by_category(RawShop.in_folder(spark, data_dir))


def net_returned_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with more units returned than sold."""
    return products.net_returned_products(RawShop.in_folder(spark, data_dir))


def return_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unit return rate per category."""
    return products.return_rate_by_category(RawShop.in_folder(spark, data_dir))


def product_rank_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank product names by revenue within each category."""
    return products.product_rank_in_category(RawShop.in_folder(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each product pair co-occurs in an order."""
    return baskets.products_bought_together(RawShop.in_folder(spark, data_dir))


def product_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of two or three products, with their lift."""
    return baskets.product_bundles(RawShop.in_folder(spark, data_dir))


def copurchase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into connected components of the frequent co-purchase graph."""
    return baskets.copurchase_groups(RawShop.in_folder(spark, data_dir))


def product_recommendations(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Recommend five products per customer that they have not yet purchased."""
    return recommendations.product_recommendations(
        RawShop.in_folder(spark, data_dir), as_of
    )


def monthly_order_counts(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Count orders per month over the last twelve months."""
    return trends.monthly_order_counts(RawShop.in_folder(spark, data_dir), as_of)


def regional_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue and its running total per region."""
    return trends.regional_running_revenue(RawShop.in_folder(spark, data_dir))


def revenue_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's revenue with the same month of the previous year."""
    return trends.revenue_year_over_year(RawShop.in_folder(spark, data_dir))


def approx_monthly_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct customer counts."""
    return trends.approx_monthly_unique_customers(RawShop.in_folder(spark, data_dir))


def period_summary(
    spark: SparkSession,
    data_dir: str,
    named_periods: Mapping[str, Period] = SUMMARY_PERIODS,
) -> DataFrame:
    """Aggregate orders, customers and revenue per named period."""
    return periods.period_summary(RawShop.in_folder(spark, data_dir), named_periods)


def period_top_products(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return the top three products by revenue in a period."""
    return periods.period_top_products(RawShop.in_folder(spark, data_dir), period)


def period_report_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the period report for every day, week and month in a single query."""
    return periods.period_report_calendar(RawShop.in_folder(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by revenue."""
    return customers.top_customers(RawShop.in_folder(spark, data_dir))


def customers_never_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who have ordered but never had a delivery."""
    return customers.customers_never_delivered(RawShop.in_folder(spark, data_dir))


def order_gap_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days between each customer's orders and flag mean gaps above 30 days."""
    return gaps.order_gap_risk(RawShop.in_folder(spark, data_dir))


def monthly_spend_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count high, medium and low spenders per month."""
    return customers.monthly_spend_segments(RawShop.in_folder(spark, data_dir))


def customer_value_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to quartiles by lifetime revenue."""
    return customers.customer_value_quartiles(RawShop.in_folder(spark, data_dir))


def approx_customer_value_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lifetime revenue thresholds for the upper three quartiles."""
    return customers.approx_customer_value_cutoffs(RawShop.in_folder(spark, data_dir))


def category_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each customer's first and last purchases are in different categories."""
    return customers.category_shift(RawShop.in_folder(spark, data_dir))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative revenue share over customers in descending revenue order."""
    return customers.revenue_concentration(RawShop.in_folder(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each monthly registration cohort who order in months 0 to 3."""
    return customers.cohort_retention(RawShop.in_folder(spark, data_dir))


def customer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer with value, risk and data quality flags."""
    return customers.customer_scorecard(RawShop.in_folder(spark, data_dir))


def customer_lapse_prediction(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Predict each customer's probability of placing no order in the next 90 days."""
    return lapse.customer_lapse_prediction(RawShop.in_folder(spark, data_dir), as_of)
