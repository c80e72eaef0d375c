"""Catalog batch jobs. Tables are written to `delivery/` and `catalog/` in the output folder."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.operators.cleaning import empty_text_to_null
from tallyworks.plans.catalog import listings
from tallyworks.plans.catalog.listings import CATALOG, LISTING_SCHEMA
from tallyworks.sources.csv_files import read_csv, write_csv
from tallyworks.sources.csv_records import read_records, split_fields
from tallyworks.sources.partitioned import KeyedTable
from tallyworks.sources.schemas import DOUBLE, INT, build_schema
from tallyworks.sources.scratch import cached
from tallyworks.sources.tables import Warehouse

log = logging.getLogger(__name__)

EXPORT_SCHEMA = StructType(
    [*LISTING_SCHEMA, *build_schema(quantity=INT, total_amount=DOUBLE)]
)


@dataclass(frozen=True)
class CatalogExport:
    """Row counts from an export of the cleaned catalog."""

    rows_written: int
    surplus_copies_removed: int


def export_clean_catalog(catalog: DataFrame, path: str) -> CatalogExport:
    """Write the cleaned catalog with line totals as CSV, overwriting `path`."""
    rows_written = write_csv(
        listings.with_line_total(listings.deduplicate_listings(catalog)), path
    )
    export = CatalogExport(rows_written, catalog.count() - rows_written)
    log.info("%s", export)
    return export


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV output of `export_clean_catalog`."""
    return read_csv(spark, path, EXPORT_SCHEMA)


def ingest_listings(delivery_dir: str, warehouse: Warehouse) -> DataFrame:
    """Store and return the listings from a folder's `.csv` files, mapping fields by position.

    Malformed records are written to `delivery/rejected`.
    """
    raw_records = read_records(
        warehouse.spark, delivery_dir, LISTING_SCHEMA.names, "*.csv", verify=False
    )
    with cached(split_fields(raw_records, LISTING_SCHEMA.names)) as records:
        warehouse.replace_all(
            "delivery",
            {
                "listings": listings.parse_listings(records),
                "rejected": listings.rejected_records(records),
            },
        )
    return warehouse.table("delivery", "listings").read()


def store_catalog(catalog: DataFrame, warehouse: Warehouse) -> int:
    """Overwrite the stored catalog, converting empty strings to null and dropping duplicates."""
    return catalog_table(warehouse).replace(empty_text_to_null(catalog).distinct())


def apply_delivery(delivery_dir: str, warehouse: Warehouse) -> DataFrame:
    """Upsert the latest listings in a folder, replacing all stored rows for their products.

    The upsert reads and rewrites only the partitions that contain delivered products. It is
    idempotent, so an interrupted job can be rerun. Returns the updated catalog with each row's
    `merge_action`.
    """
    table = catalog_table(warehouse)
    delivered = ingest_listings(delivery_dir, warehouse)
    ids = delivered.select("product_id").dropna().distinct()

    existing = table.read_around(ids).join(ids, "product_id", "left_semi")
    matched = existing.select(
        "product_id", F.lit("updated").alias("merge_action")
    ).distinct()
    actions_table = warehouse.table("delivery", "products")
    actions_table.replace(
        ids.join(matched, "product_id", "left").fillna({"merge_action": "inserted"})
    )

    actions = actions_table.read()
    incoming = listings.latest_listings(delivered).distinct()
    table.update_around(
        actions,
        lambda df: df.join(actions, "product_id", "left_anti").unionByName(incoming),
    )
    return (
        table.read()
        .join(actions, "product_id", "left")
        .fillna({"merge_action": "kept"})
    )


def catalog_table(warehouse: Warehouse) -> KeyedTable:
    """Return the stored catalog table, keyed by `product_id`."""
    return KeyedTable(warehouse, "catalog", CATALOG, key="product_id")
