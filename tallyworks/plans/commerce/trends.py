"""Order, customer and revenue time series.

All windows run over daily or monthly aggregates, so their size is bounded by the date range.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.arithmetic import money, percentage
from tallyworks.functions.times import month_label, month_start
from tallyworks.plans.commerce.shop import Shop, is_not_cancelled


def monthly_order_counts(shop: Shop, as_of: date, months: int = 12) -> DataFrame:
    """Count orders per month since the date `months` months before `as_of`, newest first."""
    cutoff = F.add_months(F.lit(as_of), -months).cast("timestamp_ntz")
    return (
        shop.dated_orders.filter(F.col("order_date") >= cutoff)
        .groupBy(month_start("order_date").alias("month"))
        .agg(F.count("*").alias("total_orders"))
        .select(month_label("month").alias("order_month"), "total_orders")
        .orderBy(F.desc("order_month"))
    )


def regional_running_revenue(shop: Shop) -> DataFrame:
    """Return daily revenue and its running total per region."""
    running_total = F.sum("revenue").over(
        Window.partitionBy("region_code").orderBy("order_day")
    )
    return (
        shop.dated_sales.groupBy(
            "region_code", F.col("order_date").cast("date").alias("order_day")
        )
        .agg(F.sum("revenue").alias("revenue"))
        .select(
            "region_code",
            "order_day",
            money("revenue").alias("daily_revenue"),
            money(running_total).alias("running_total"),
        )
        .orderBy("region_code", "order_day")
    )


def revenue_year_over_year(shop: Shop) -> DataFrame:
    """Compare each month's revenue with the same month of the previous year, if it had sales."""
    month_window = Window.partitionBy("month").orderBy("year")
    prev_year_revenue = F.sum("revenue").over(month_window.rangeBetween(-1, -1))
    growth = percentage(F.col("revenue") - F.col("earlier"), F.col("earlier"))
    return (
        shop.dated_sales.withColumns(
            {"year": F.year("order_date"), "month": F.month("order_date")}
        )
        .groupBy("year", "month")
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn("earlier", prev_year_revenue)
        .select(
            "year",
            "month",
            money("revenue").alias("revenue"),
            money("earlier").alias("prev_year_revenue"),
            growth.alias("yoy_growth_percent"),
        )
    )


def approx_monthly_unique_customers(shop: Shop, precision_bits: int = 14) -> DataFrame:
    """Estimate monthly and cumulative distinct customer counts, excluding cancelled orders.

    Only one HyperLogLog sketch per month and task is shuffled. With 14 bits the standard error is
    0.8%, so a 5% error corresponds to about six standard errors.
    """
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("month"))
    return (
        shop.dated_orders.filter(is_not_cancelled())
        .groupBy(month_start("order_date").alias("month"))
        .agg(
            F.count("*").alias("total_orders"),
            F.hll_sketch_agg("customer_id", precision_bits).alias("sketch"),
        )
        .select(
            month_label("month").alias("order_month"),
            "total_orders",
            F.hll_sketch_estimate("sketch").alias("approx_customers"),
            F.hll_sketch_estimate(cumulative_sketch).alias("approx_customers_to_date"),
        )
    )
