"""Load raw shop exports without cleaning, with record counts for reconciliation.

`export/` contains the four tables with their raw schemas, plus `rejected_records`,
`unreadable_values` and `record_counts`. Each run overwrites all of them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.plans.commerce.shop import ITEMS, TABLES, RawShop
from tallyworks.sources.literal import create_literal_df
from tallyworks.sources.tables import Warehouse

LAYER = "export"


def load_exports(raw_dir: str, warehouse: Warehouse) -> DataFrame:
    """Load a folder of exports and return the read, stored and rejected counts per table."""
    raw = RawShop.in_folder(warehouse.spark, raw_dir)
    error_tables = raw.faults(TABLES)
    stored = warehouse.replace_all(
        LAYER, {**{name: raw.read(name) for name in TABLES}, **error_tables}
    )

    rejected_counts = (
        warehouse.table(LAYER, "rejected_records").read().groupBy("table_name").count()
    )
    rejected = {**dict.fromkeys(TABLES, 0), **dict(rejected_counts.take(len(TABLES)))}
    record_counts = create_literal_df(
        warehouse.spark,
        [
            (name, stored[name] + rejected[name], stored[name], rejected[name])
            for name in TABLES
        ],
        "table_name string, records_read bigint, records_stored bigint, records_rejected bigint",
    )
    warehouse.table(LAYER, "record_counts").replace(record_counts)
    return record_counts


def item_outcomes(warehouse: Warehouse) -> DataFrame:
    """Label each item from the last load `loaded`, `flagged` (unparseable values) or `rejected`."""

    def read_table(name: str) -> DataFrame:
        return warehouse.table(LAYER, name).read()

    items = read_table(ITEMS)
    is_item_record = F.col("table_name") == ITEMS
    ordered_columns = F.array_intersect(
        F.lit(items.columns), F.collect_set("column_name")
    )
    flags = (
        read_table("unreadable_values")
        .filter(is_item_record)
        .groupBy("record_id")
        .agg(F.array_join(ordered_columns, ",").alias("unreadable_columns"))
    )
    outcome = F.when(F.col("unreadable_columns").isNull(), "loaded").otherwise(
        "flagged"
    )
    loaded = items.join(
        flags, F.col("item_id").eqNullSafe(F.col("record_id")), "left"
    ).select(
        *items.columns,
        F.lit(len(items.columns)).alias("field_count"),
        outcome.alias("outcome"),
        "unreadable_columns",
    )
    rejected = (
        read_table("rejected_records")
        .filter(is_item_record)
        .select(F.col("first_field").alias("item_id"), "field_count")
        .withColumn("outcome", F.lit("rejected"))
    )
    return loaded.unionByName(rejected, allowMissingColumns=True)
