"""Standardize, deduplicate and aggregate point-of-sale transactions.

Terminals re-send records, so one transaction can appear under several arrival numbers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, TimestampNTZType

from tallyworks.functions.parsing import DECIMAL_PATTERN, parse
from tallyworks.operators.cleaning import keep_first
from tallyworks.operators.ordered import with_row_number


def standardize(transactions: DataFrame, tax_factor: float = 1.18) -> DataFrame:
    """Parse the timestamp and base price, fill null statuses and add the tax-inclusive price."""
    return transactions.select(
        "arrival_no",
        "transaction_id",
        "user_id",
        F.col("product_category").alias("category"),
        F.coalesce("status", F.lit("Unknown")).alias("status"),
        parse(F.col("raw_timestamp"), TimestampNTZType()).alias("event_time"),
        parse(F.col("base_price"), DoubleType(), DECIMAL_PATTERN).alias("base_price"),
    ).withColumn("final_price", F.col("base_price") * tax_factor)


def first_per_user_day(transactions: DataFrame) -> DataFrame:
    """Return the first record received for each user and day."""
    return keep_first(transactions, ["user_id", "transaction_date"], ["arrival_no"])


def deduplicate_sales(transactions: DataFrame, *extra_columns: str) -> DataFrame:
    """Return distinct rows of transaction, store, price and `extra_columns`. Supports streaming."""
    # The state store compares keys as bytes, so normalize zero and NaN to one representation each.
    price = F.nanvl(F.col("price") + 0.0, F.lit(float("nan")))
    sales = transactions.select(
        "transaction_id", "store_id", price.alias("price"), *extra_columns
    )
    return sales.distinct()


def price_or_zero() -> Column:
    """Return a record's revenue contribution: its price, or 0 if the price is null or NaN."""
    return F.coalesce(_price_or_null(), F.lit(0.0))


def store_revenue(transactions: DataFrame) -> DataFrame:
    """Compute revenue per store after deduplicating re-sent records."""
    return (
        deduplicate_sales(transactions)
        .groupBy("store_id")
        .agg(F.sum(price_or_zero()).alias("total_revenue"))
        .orderBy("store_id")
    )


def price_stats(transactions: DataFrame) -> DataFrame:
    """Compute the min, max and average price per store (scope `store`) and overall (`all`)."""
    price = _price_or_null()
    store_stats = transactions.groupBy("store_id").agg(
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        F.sum(price).alias("total"),
        F.count(price).alias("prices"),
    )
    overall_stats = store_stats.agg(
        F.min("min_price"), F.max("max_price"), F.sum("total"), F.sum("prices")
    )
    return (
        store_stats.select(F.lit("store").alias("scope"), "*")
        .union(overall_stats.select(F.lit("all"), F.lit(None), "*"))
        .withColumn("avg_price", F.try_divide("total", "prices"))
        .drop("total", "prices")
    )


def mean_sale_by_category(transactions: DataFrame, region: str) -> DataFrame:
    """Compute the average sale amount per product category within one region."""
    return (
        transactions.filter(
            (F.col("region") == region) & F.col("product_category").isNotNull()
        )
        .groupBy("product_category")
        .agg(F.avg("amount").alias("avg_sale_amount"))
    )


def high_volume_cities(transactions: DataFrame, threshold: int) -> DataFrame:
    """Return cities with more than `threshold` records."""
    counts = transactions.groupBy("city").agg(F.count("*").alias("total_count"))
    return counts.filter(F.col("total_count") > threshold)


def sort_for_export(transactions: DataFrame, slices: int | None = None) -> DataFrame:
    """Sort and number records by date descending, then store, then amount descending."""
    columns = ["arrival_no", "transaction_id", "transaction_date", "store_id", "amount"]
    sort_keys = [F.desc("transaction_date"), "store_id", F.desc("amount"), "arrival_no"]
    numbered_df = with_row_number(
        transactions.select(columns), sort_keys, "sort_position", slices
    )
    return numbered_df.select("sort_position", *columns)


def head_and_tail(transactions: DataFrame, count: int = 5) -> DataFrame:
    """Return the first and last `count` records in arrival order, labeled by `side`."""
    head, tail = (
        transactions.orderBy(order).limit(count).select(F.lit(side).alias("side"), "*")
        for side, order in (
            ("head", F.asc("arrival_no")),
            ("tail", F.desc("arrival_no")),
        )
    )
    return head.union(tail)


def _price_or_null() -> Column:
    return F.when(~F.isnan("price"), F.col("price"))
