"""Idempotent sinks that give exactly-once results when Spark replays an interrupted batch."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyworks.errors import ConfigurationError
from tallyworks.operators.quality import union_all
from tallyworks.sources import files
from tallyworks.sources.csv_records import (
    FILE_NAME,
    MALFORMED,
    rejected,
    filter_well_formed,
)
from tallyworks.sources.partitioned import KeyedTable
from tallyworks.sources.scratch import cached
from tallyworks.sources.tables import UpdatableTable, Warehouse, overwrite

log = logging.getLogger(__name__)

BATCH_COLUMN = "batch"

UpdateFn = Callable[[DataFrame, int, DataFrame | None], DataFrame]


@dataclass(frozen=True)
class BatchLog:
    """A table partitioned by batch ID. A replayed batch overwrites its own partition."""

    spark: SparkSession
    path: str

    def append(self, df: DataFrame, batch_id: int) -> int:
        """Write a batch to its partition and return the row count."""
        return overwrite(
            df, files.join(self.path, f"{BATCH_COLUMN}={batch_id}"), "parquet"
        )

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        return self.spark.read.parquet(self.path).drop(BATCH_COLUMN)


@dataclass(frozen=True)
class TieredHistory:
    """An LSM-style history of all batches, for streams that look up earlier rows by key.

    Tiers hold 1, 2, 4, ... batches, matching the set bits of the batch count. A new batch is
    compacted with all lower tiers into the first free tier. After n batches, at most log2(n) + 1
    range-partitioned tables exist, and each row has been rewritten at most that many times.
    Tiers in use are never overwritten, so replaying a batch is idempotent.
    """

    output: Warehouse
    name: str
    key: str

    def append(self, df: DataFrame, batch_id: int) -> None:
        free_level = next(level for level in count() if not batch_id >> level & 1)
        self._tier(free_level).replace(
            union_all([df, *[self._tier(level).read() for level in range(free_level)]])
        )

    def read(self, batch_count: int, around: DataFrame | None = None) -> DataFrame:
        """Read the history after `batch_count` batches.

        If `around` is given, read only the partitions that cover its keys.
        """
        tiers = [
            self._tier(level)
            for level in range(batch_count.bit_length())
            if batch_count >> level & 1
        ]
        return union_all(
            tier.read() if around is None else tier.read_around(around)
            for tier in tiers
        )

    def _tier(self, level: int) -> KeyedTable:
        return KeyedTable(self.output, "history", f"{self.name}/tier_{level}", self.key)


def get_batch_log(warehouse: Warehouse, name: str) -> BatchLog:
    """Return the named batch log in a warehouse."""
    return BatchLog(warehouse.spark, warehouse.path("logs", name))


def get_rejected_log(warehouse: Warehouse, name: str) -> BatchLog:
    """Return the log of malformed CSV records rejected by the named streaming job."""
    return get_batch_log(warehouse, f"{name}_rejected")


def get_live_table(warehouse: Warehouse, name: str) -> UpdatableTable:
    """Return the table maintained by the named streaming job."""
    return warehouse.updatable_table("live", name)


def materialize_for_batch(df: DataFrame, warehouse: Warehouse, name: str) -> DataFrame:
    """Materialize a DataFrame for reuse within a batch. The next batch overwrites it."""
    path = warehouse.path("work", name)
    overwrite(df, path, "parquet")
    return warehouse.spark.read.schema(df.schema).parquet(path)


def maintain_live_table(
    stream_df: DataFrame, warehouse: Warehouse, name: str, update_fn: UpdateFn
) -> DataStreamWriter:
    """Replace a live table with `update_fn(batch_df, batch_id, current_df)` on every batch.

    `current_df` is None for the first batch. The table version is the ID of the last committed
    batch. It is written last, so a replayed batch whose ID equals the version can be skipped.
    Malformed CSV records are routed to the rejected log instead (see `get_rejected_log`).
    """
    table = get_live_table(warehouse, name)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        version = table.version()
        if version > batch_id:
            raise ConfigurationError(
                f"{table.path} is ahead of the stream's checkpoint"
            )
        if version == batch_id:
            # Stateful operators commit their state only if the batch is fully consumed.
            batch_df.write.format("noop").mode("overwrite").save()
            return
        current_df = table.read() if version >= 0 else None
        if MALFORMED not in batch_df.columns:
            table.replace(update_fn(batch_df, batch_id, current_df), batch_id)
            return
        with cached(batch_df):
            if rejected_count := get_rejected_log(warehouse, name).append(
                rejected(batch_df), batch_id
            ):
                log.warning(
                    "batch %d: %d records have a wrong number of fields",
                    batch_id,
                    rejected_count,
                )
            table.replace(
                update_fn(
                    filter_well_formed(batch_df).drop(FILE_NAME), batch_id, current_df
                ),
                batch_id,
            )

    return stream_df.writeStream.option(
        "checkpointLocation", warehouse.path("checkpoints", name)
    ).foreachBatch(process_batch)
