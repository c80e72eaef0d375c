"""Listing cleanup and quality checks. A product can have several listings, identical or not."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.cleaning import (
    convert_columns,
    empty_text_to_null,
    fill_missing_by_type,
)
from tallyworks.operators.quality import count_by_keys
from tallyworks.sources.csv_records import FILE_NAME, rejected, filter_well_formed
from tallyworks.sources.schemas import RAW_SCHEMAS, TEXT
from tallyworks.sources.scratch import materialize

CATALOG = "product_catalog"
LISTING_SCHEMA = RAW_SCHEMAS[CATALOG]


def parse_listings(records: DataFrame) -> DataFrame:
    """Parse well-formed CSV records into typed listings, keeping the source file name."""
    numeric_types = {
        field.name: field.dataType for field in LISTING_SCHEMA if field.dataType != TEXT
    }
    return convert_columns(
        empty_text_to_null(filter_well_formed(records)), numeric_types
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """The records with a wrong number of fields: their file, first field and whole text."""
    return empty_text_to_null(rejected(records).drop("field_count"))


def deduplicate_listings(catalog: DataFrame) -> DataFrame:
    """Fill missing values, then drop duplicates, including rows that only match once filled."""
    return fill_missing_by_type(catalog).distinct()


def with_line_total(listings: DataFrame, quantity: int = 1) -> DataFrame:
    """Add `quantity` and `total_amount`, treating each listing as an order line."""
    return listings.withColumns(
        {"quantity": F.lit(quantity), "total_amount": F.col("initial_price") * quantity}
    )


def expensive_listings(catalog: DataFrame, above: float = 1000) -> DataFrame:
    """Return the title, price, rating and seller of cleaned listings priced over `above`."""
    if above >= 0:
        # Filled-in prices cannot exceed this threshold, so push the filter down to the scan.
        catalog = catalog.filter(F.col("initial_price") > above)
    return (
        deduplicate_listings(catalog)
        .filter(F.col("initial_price") > above)
        .select("title", "initial_price", "rating", "seller_name")
    )


def duplicate_counts(catalog: DataFrame) -> DataFrame:
    """Count duplicate product ids, and duplicate rows before and after filling missing values.

    Returns a single row. Duplicates must share a product id, so the full-row comparison only runs
    on rows whose id occurs more than once.
    """
    product_counts = materialize(
        count_by_keys(catalog, "product_id"), "listings-per-product"
    )
    duplicate_ids = product_counts.filter(F.col("n_rows") > 1)
    candidates = materialize(
        catalog.join(duplicate_ids, "product_id", "left_semi"), "repeated-listings"
    )

    def count_duplicates(df: DataFrame) -> Column:
        row_counts = count_by_keys(df, *df.columns)
        return row_counts.agg(F.coalesce(F.sum(F.col("n_rows") - 1), F.lit(0))).scalar()

    totals = product_counts.agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("total_rows"),
        F.count_if(F.col("n_rows") > 1).alias("repeated_product_ids"),
    )
    return totals.select(
        "total_rows",
        count_duplicates(candidates).alias("surplus_rows"),
        count_duplicates(fill_missing_by_type(candidates)).alias(
            "surplus_rows_after_fill"
        ),
        "repeated_product_ids",
    )


def latest_listings(delivered: DataFrame) -> DataFrame:
    """Return each product's rows from the latest file containing it, ordering files by name."""
    latest_files = delivered.groupBy("product_id").agg(
        F.max(FILE_NAME).alias(FILE_NAME)
    )
    return delivered.join(latest_files, ["product_id", FILE_NAME], "left_semi").drop(
        FILE_NAME
    )
