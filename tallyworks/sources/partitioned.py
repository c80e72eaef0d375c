"""Partitioned storage for large tables, so small reads and updates touch only a few partitions."""

import json
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.errors import MissingTableError
from tallyworks.session import tune_joins
from tallyworks.sources import files
from tallyworks.sources.tables import Warehouse, overwrite

PARTITION_COLUMN = "part"
NUM_PARTITIONS_CONF_KEY = "spark.tallyworks.keyRanges.parts"
RANGE_WIDTH_CONF_KEY = "spark.tallyworks.keyRanges.width"

# `direct_parts` value for large or wide tables: each write task produces at most this many files.
SMALL_PARTITION_COUNT = 64

TransformFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class PartitionedTable:
    """A table stored under `rows/`, partitioned by the integer column `PARTITION_COLUMN`.

    An update writes the new partitions to `staged/`, adds a commit marker, and then copies them
    into place with dynamic partition overwrite. If the copy is interrupted, readers use the staged
    partitions instead of the old ones, and the next update completes it. Assumes a single writer.

    Rows are shuffled by partition to minimize the file count. A write known to touch at most
    `direct_parts` partitions skips the shuffle, and each task writes a file per partition it holds.

    `notes` defines extra columns that an update may store with its rows; they are null elsewhere.
    Opening the table without them hides them on read and drops them from updated partitions.
    """

    warehouse: Warehouse
    layer: str
    name: str
    direct_parts: int = field(default=0, kw_only=True)
    notes: StructType = field(default_factory=StructType, kw_only=True)

    def exists(self) -> bool:
        return files.exists(self._spark, self._path("rows", "_READY"))

    def read(self, partition_ids: Collection[int] | None = None) -> DataFrame:
        """Read the given partitions (all by default), without `PARTITION_COLUMN`."""
        return self.read_with_part(partition_ids).drop(PARTITION_COLUMN)

    def read_with_part(self, partition_ids: Collection[int] | None = None) -> DataFrame:
        df = self._load("rows")
        if self._is_unfinished():
            staged_dirs = files.glob_names(
                self._spark, self._path("staged", f"{PARTITION_COLUMN}=*")
            )
            staged_ids = [int(dir_name.partition("=")[2]) for dir_name in staged_dirs]
            df = df.filter(~F.col(PARTITION_COLUMN).isin(staged_ids)).union(
                self._load("staged")
            )
        return (
            df
            if partition_ids is None
            else df.filter(F.col(PARTITION_COLUMN).isin(list(partition_ids)))
        )

    def replace(
        self, df: DataFrame, partition_ids: Collection[int] = (), **layout: object
    ) -> int:
        """Overwrite the table with `df`, which must include `PARTITION_COLUMN`.

        `partition_ids` lists the partitions that `df` may contain, if known. After an interrupted
        write the table is treated as missing.
        """
        row_count = self._write(self._arranged(df, partition_ids), "rows", "static")
        layout["schema"] = df.drop(
            PARTITION_COLUMN, *self.notes.names
        ).schema.jsonValue()
        files.write_text(self._spark, self._path("rows", "_LAYOUT"), json.dumps(layout))
        self._mark_finished()
        files.touch(self._spark, self._path("rows", "_READY"))
        return row_count

    def update(self, partition_ids: Collection[int], transform: TransformFn) -> None:
        """Rewrite the given partitions with `transform`, which must not leave any of them empty."""
        if self._is_unfinished():
            self._finish()
        if partition_ids:
            updated_df = transform(self.read_with_part(partition_ids))
            self._write(self._arranged(updated_df, partition_ids), "staged", "static")
            files.touch(self._spark, self._path("staged", f"_UPDATE_{uuid4().hex}"))
            self._finish()

    @property
    def _spark(self) -> SparkSession:
        return self.warehouse.spark

    def _path(self, *segments: str) -> str:
        return files.join(self.warehouse.path(self.layer, self.name), *segments)

    def _layout(self) -> dict:
        if not self.exists():
            raise MissingTableError(f"no complete table at {self._path()}")
        return json.loads(files.read_text(self._spark, self._path("rows", "_LAYOUT")))

    def _load(self, subdir: str) -> DataFrame:
        tune_joins(self._spark)
        base_schema = StructType.fromJson(self._layout()["schema"])
        schema = StructType([*base_schema, *self.notes]).add(
            PARTITION_COLUMN, "integer"
        )
        return self._spark.read.load(
            self._path(subdir), self.warehouse.file_format, schema
        )

    def _arranged(self, df: DataFrame, partition_ids: Collection[int]) -> DataFrame:
        return (
            df
            if 0 < len(partition_ids) <= self.direct_parts
            else df.hint("rebalance", PARTITION_COLUMN)
        )

    def _write(self, df: DataFrame, subdir: str, mode: str) -> int:
        options = {"partitionOverwriteMode": mode}
        return overwrite(
            df,
            self._path(subdir),
            self.warehouse.file_format,
            options,
            [PARTITION_COLUMN],
        )

    def _staged_update(self) -> str:
        return "".join(files.glob_names(self._spark, self._path("staged", "_UPDATE_*")))

    def _is_unfinished(self) -> bool:
        update_marker = self._staged_update()
        return update_marker not in (
            "",
            files.read_text(self._spark, self._path("rows", "_FINISHED")),
        )

    def _finish(self) -> None:
        self._write(self._load("staged"), "rows", "dynamic")
        self._mark_finished()

    def _mark_finished(self) -> None:
        files.write_text(
            self._spark, self._path("rows", "_FINISHED"), self._staged_update()
        )


@dataclass(frozen=True)
class KeyRanges:
    """Ranges of `width` consecutive IDs, assigned round-robin to `parts` partitions.

    The ID is the key's numeric suffix. IDs issued together are therefore co-located, and a batch of
    recent IDs touches few partitions. Keys without a numeric suffix are hash-partitioned.
    """

    parts: int
    width: int

    @classmethod
    def configured(cls, spark: SparkSession) -> "KeyRanges":
        """Build from the Spark config. Defaults to one partition per core, width `1000 * parts`."""
        num_partitions = int(
            spark.conf.get(
                NUM_PARTITIONS_CONF_KEY, str(spark.sparkContext.defaultParallelism)
            )
        )
        return cls(
            num_partitions,
            int(spark.conf.get(RANGE_WIDTH_CONF_KEY, str(1000 * num_partitions))),
        )

    def part_of(self, key: str) -> Column:
        numeric_id = F.regexp_extract(
            F.col(key).cast("string"), r"\d{1,18}\z", 0
        ).try_cast("bigint")
        range_index = F.call_function("div", numeric_id, F.lit(self.width))
        return F.pmod(F.coalesce(range_index, F.xxhash64(key)), self.parts).cast("int")


@dataclass(frozen=True)
class KeyedTable(PartitionedTable):
    """A table partitioned by `KeyRanges` on `key`. Ranges stay fixed until the next `replace`."""

    key: str

    def replace(self, df: DataFrame) -> int:
        ranges = KeyRanges.configured(self._spark)
        partitioned_df = df.withColumn(PARTITION_COLUMN, ranges.part_of(self.key))
        return super().replace(
            partitioned_df, range(ranges.parts), ranges=asdict(ranges)
        )

    def read_around(self, keys: DataFrame) -> DataFrame:
        """Read the partitions that the `key` values in `keys` map to."""
        return self.read(collect_partition_ids(keys, self._part()))

    def update_around(self, keys: DataFrame, transform: TransformFn) -> None:
        """Rewrite the partitions for `keys` with `transform`, which may add rows for those keys."""
        partition_expr = self._part()
        self.update(
            collect_partition_ids(keys, partition_expr),
            lambda df: transform(df.drop(PARTITION_COLUMN)).withColumn(
                PARTITION_COLUMN, partition_expr
            ),
        )

    def upsert(self, updates: DataFrame) -> None:
        """Upsert by null-safe key, replacing all matching rows. Evaluates `updates` repeatedly."""
        keys = updates.select(F.col(self.key).alias("_key")).distinct()
        join_condition = F.col(self.key).eqNullSafe(F.col("_key"))
        self.update_around(
            updates,
            lambda existing: existing.join(
                keys, join_condition, "left_anti"
            ).unionByName(updates),
        )

    def _part(self) -> Column:
        return KeyRanges(**self._layout()["ranges"]).part_of(self.key)


def collect_partition_ids(df: DataFrame, partition_expr: Column) -> list[int]:
    """Collect the distinct partition IDs in `df`. The result is bounded by the partition count."""
    return df.agg(F.collect_set(partition_expr)).first()[0]
