"""Revenue and return metrics by product and category.

Items are included regardless of order status or date, provided their product is in the catalog.
Products without a category are grouped under a null category.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.arithmetic import money, percentage
from tallyworks.operators.ordered import with_dense_rank
from tallyworks.plans.commerce.shop import Shop


def revenue_by_category(shop: Shop) -> DataFrame:
    """Return net revenue per category, in descending order."""
    return (
        shop.product_sales.groupBy("category")
        .agg(money(F.sum("revenue")).alias("total_revenue"))
        .orderBy(F.desc("total_revenue"), "category")
    )


def net_returned_products(shop: Shop) -> DataFrame:
    """Find products with more units returned than sold."""
    net_returned = shop.product_sales.filter(F.col("net_quantity") < 0)
    return net_returned.select("product_id", "product_name", "net_quantity")


def return_rate_by_category(shop: Shop) -> DataFrame:
    """Compute the return rate per category, in descending order.

    The rate is returned units as a percentage of all units sold or returned.
    """
    return (
        shop.product_sales.groupBy("category")
        .agg(
            F.sum("returned_units").alias("returned_items"),
            F.sum("moved_units").alias("total_items"),
        )
        .withColumn(
            "return_rate_pct", percentage(F.col("returned_items"), F.col("total_items"))
        )
        .orderBy(F.desc("return_rate_pct"), "category")
    )


def product_rank_in_category(shop: Shop) -> DataFrame:
    """Rank products by unrounded revenue per category, combining those with the same name."""
    name_totals = shop.product_sales.groupBy("category", "product_name").agg(
        F.sum("revenue").alias("revenue")
    )
    return with_dense_rank(
        name_totals, "revenue", "rank_in_category", within=["category"]
    ).select(
        "category",
        "product_name",
        money("revenue").alias("total_revenue"),
        "rank_in_category",
    )
