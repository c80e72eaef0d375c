"""Streaming revenue per store from point-of-sale transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyworks.plans.stores.transactions import deduplicate_sales, price_or_zero
from tallyworks.session import apply_defaults
from tallyworks.sources.csv_records import FILE_NAME, MALFORMED
from tallyworks.sources.tables import Warehouse
from tallyworks.streaming.sinks import maintain_live_table

STORE_REVENUE = "store_revenue"

_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def track_store_revenue(
    transactions_df: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Update revenue per store, deduplicating redelivered records however late they arrive.

    The deduplication state holds every sale and would outgrow the heap, so it uses the RocksDB
    state store unless the session configures another provider.
    """
    apply_defaults(transactions_df.sparkSession, _ROCKSDB_SETTINGS)

    def merge_batch(
        new_sales_df: DataFrame, _batch_id: int, current_df: DataFrame | None
    ) -> DataFrame:
        totals_df = new_sales_df.select(
            "store_id",
            F.lit(1).alias("record_count"),
            price_or_zero().alias("total_revenue"),
        )
        if current_df is not None:
            totals_df = totals_df.unionByName(current_df)
        return totals_df.groupBy("store_id").agg(
            *[F.sum(name).alias(name) for name in ("record_count", "total_revenue")]
        )

    error_cols = [
        name for name in (FILE_NAME, MALFORMED) if name in transactions_df.columns
    ]
    return maintain_live_table(
        deduplicate_sales(transactions_df, *error_cols),
        warehouse,
        STORE_REVENUE,
        merge_batch,
    )
