"""Catalog queries that run directly on a folder of raw tables or delivered files."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators import quality
from tallyworks.plans.catalog import attributes, jobs, listings
from tallyworks.plans.catalog.listings import CATALOG
from tallyworks.sources import inference
from tallyworks.sources.raw import read_raw
from tallyworks.sources.scratch import create_scratch_folder
from tallyworks.sources.tables import Warehouse


def catalog_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog's dimensions and each column's type and missing value count."""
    return quality.profile(read_raw(spark, data_dir, CATALOG))


def catalog_duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows and duplicate product ids."""
    return listings.duplicate_counts(read_raw(spark, data_dir, CATALOG))


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned catalog as CSV and read it back."""
    path = create_scratch_folder(spark, "catalog-export")
    jobs.export_clean_catalog(read_raw(spark, data_dir, CATALOG), path)
    return jobs.read_export(spark, path)


def expensive_listings(
    spark: SparkSession, data_dir: str, above: float = 1000
) -> DataFrame:
    """Return the cleaned listings above a price threshold."""
    return listings.expensive_listings(read_raw(spark, data_dir, CATALOG), above)


def catalog_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten specifications, sizes, offers and other JSON columns to one row per attribute."""
    warehouse = Warehouse.temporary(spark, "catalog")
    attributes.save_attributes(read_raw(spark, data_dir, CATALOG), warehouse)
    return warehouse.table("catalog", "attributes").read()


def catalog_folder_scan(spark: SparkSession, delivery_dir: str) -> DataFrame:
    """Load the listings from a folder of CSV files into one typed DataFrame."""
    return jobs.ingest_listings(delivery_dir, Warehouse.temporary(spark, "catalog"))


def catalog_rejected_records(spark: SparkSession, delivery_dir: str) -> DataFrame:
    """Return the records rejected during ingestion, to be sent back to the supplier."""
    warehouse = Warehouse.temporary(spark, "catalog")
    jobs.ingest_listings(delivery_dir, warehouse)
    return warehouse.table("delivery", "rejected").read()


def csv_schema_inference(spark: SparkSession, delivery_dir: str) -> DataFrame:
    """Infer the column names and types of a folder of CSV files."""
    return inference.infer_columns(spark, delivery_dir)
