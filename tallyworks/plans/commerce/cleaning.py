"""Idempotent cleaning of the raw shop tables.

Empty strings become null, except in join keys, which are matched exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.parsing import parse_mixed_timestamp
from tallyworks.functions.text import empty_to_null, strip, title_case
from tallyworks.operators.cleaning import empty_text_to_null

UNKNOWN_CUSTOMER = "UNKNOWN"


def clean_orders(orders: DataFrame) -> DataFrame:
    """Fill missing customer ids with `UNKNOWN` and parse mixed-format dates as timestamps.

    No orders are dropped: unparseable dates become null.
    """
    return (
        empty_text_to_null(orders, keep=["order_id"])
        .fillna({"customer_id": UNKNOWN_CUSTOMER})
        .withColumn("order_date", parse_mixed_timestamp(F.col("order_date")))
    )


def clean_products(products: DataFrame) -> DataFrame:
    """Normalise the case and surrounding whitespace of product names."""
    products = empty_text_to_null(products, keep=["product_id"])
    return products.withColumn("product_name", normalise_name(F.col("product_name")))


def normalise_name(name: Column) -> Column:
    """Trim and title-case a name, returning null if it is blank."""
    return title_case(empty_to_null(strip(name)))
