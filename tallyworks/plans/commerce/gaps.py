"""Time between a customer's consecutive orders, as an indicator of churn risk.

Each gap is rounded to a tenth of a day before averaging. Gaps are stored as integer tenths so
that the comparison with the threshold is exact.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.operators.ordered import with_gaps
from tallyworks.plans.commerce.shop import Shop

AT_RISK_ABOVE_DAYS = 30

_SECONDS_PER_TENTH_DAY = 8640


def order_gap_risk(shop: Shop, limit_days: int = AT_RISK_ABOVE_DAYS) -> DataFrame:
    """Return one row per repeat order, with the gap since the previous order and the risk flag."""
    gaps = with_gaps(
        shop.customer_orders, "customer_id", "order_date", _gap_in_tenths_of_day
    )
    return gaps.filter(F.col("previous").isNotNull()).select(
        "customer_id",
        "order_date",
        F.col("previous").alias("previous_order_date"),
        (F.col("gap") / 10).alias("days_gap"),
        _risk_flag(F.col("gap_sum"), F.col("gap_count"), limit_days).alias(
            "status_flag"
        ),
    )


def customer_gap_summary(
    orders: DataFrame, limit_days: int = AT_RISK_ABOVE_DAYS
) -> DataFrame:
    """Return the mean gap and risk flag for each customer with two or more dated orders.

    Intraday gaps are computed from each day's distinct timestamps (at most 86,400). Gaps between
    days use a window over one row per day. This bounds the data a task holds for one customer,
    regardless of how many orders they place.
    """
    times = F.col("times")
    intraday_gaps = F.transform(
        F.slice(times, 2, F.size(times)),
        lambda time, index: _gap_in_tenths_of_day(times[index], time),
    )
    daily_summary = (
        orders.groupBy("customer_id", F.col("order_date").cast("date"))
        .agg(
            F.count("*").alias("orders"),
            F.sort_array(F.collect_set("order_date")).alias("times"),
        )
        .select(
            "customer_id",
            "orders",
            F.array_min(times).alias("first"),
            F.array_max(times).alias("last"),
            F.aggregate(
                intraday_gaps, F.lit(0).cast("bigint"), lambda a, b: a + b
            ).alias("in_day"),
        )
    )
    previous_order_time = F.lag("last").over(
        Window.partitionBy("customer_id").orderBy("first")
    )
    interday_gap = _gap_in_tenths_of_day(
        F.coalesce(previous_order_time, "first"), F.col("first")
    )
    gap_sum = F.col("gap_sum")
    gap_count = F.col("order_count") - 1
    return (
        daily_summary.withColumn("tenths", F.col("in_day") + interday_gap)
        .groupBy("customer_id")
        .agg(
            F.sum("orders").alias("order_count"),
            F.min("first").alias("first_order_date"),
            F.max("last").alias("last_order_date"),
            F.sum("tenths").alias("gap_sum"),
        )
        .filter(gap_count > 0)
        .withColumn("avg_gap_days", gap_sum / (gap_count * 10))
        .withColumn("status_flag", _risk_flag(gap_sum, gap_count, limit_days))
        .drop("gap_sum")
    )


def _gap_in_tenths_of_day(earlier: Column, later: Column) -> Column:
    seconds = (later - earlier).cast("interval second").cast("bigint")
    return F.call_function(
        "div", seconds + _SECONDS_PER_TENTH_DAY // 2, F.lit(_SECONDS_PER_TENTH_DAY)
    )


def _risk_flag(gap_sum_tenths: Column, gap_count: Column, limit_days: int) -> Column:
    return F.when(gap_sum_tenths > gap_count * (limit_days * 10), "At Risk").otherwise(
        "Active"
    )
