"""Tables stored as folders in Spark's built-in file formats."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyworks.errors import MissingTableError
from tallyworks.session import run_concurrently, tune_joins
from tallyworks.sources import files
from tallyworks.sources.scratch import COMPRESSION, create_scratch_folder

log = logging.getLogger(__name__)

_SUCCESS_MARKER = "_SUCCESS"
_VERSION_MARKER = "_VERSION_"


def overwrite(
    df: DataFrame,
    path: str,
    file_format: str,
    options: Mapping[str, object] | None = None,
    partition_by: list[str] | None = None,
) -> int:
    """Overwrite the data and schema at `path`. Return the row count observed during the write."""
    observation = Observation()
    defaults = {"compression": COMPRESSION} if file_format == "parquet" else {}
    (
        df.observe(observation, F.count("*").alias("rows"))
        .write.format(file_format)
        .options(**{**defaults, **(options or {})})
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        .mode("overwrite")
        .save(path, partitionBy=partition_by)
    )
    row_count = observation.get["rows"]
    log.info("wrote %d rows to %s", row_count, path)
    return row_count


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the last `overwrite` of `path` completed successfully."""
    return files.exists(spark, files.join(path, _SUCCESS_MARKER))


@dataclass(frozen=True)
class Table:
    """A table fully rebuilt from other tables. It counts as missing after an interrupted write."""

    spark: SparkSession
    path: str
    file_format: str = "parquet"

    def exists(self) -> bool:
        return is_complete(self.spark, self.path)

    def read(self) -> DataFrame:
        if not self.exists():
            raise MissingTableError(f"no complete table at {self.path}")
        tune_joins(self.spark)
        return self.spark.read.format(self.file_format).load(self.path)

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table and return the row count. `df` must not read from this table."""
        return overwrite(df, self.path, self.file_format)


@dataclass(frozen=True)
class UpdatableTable:
    """A single-writer table whose next version is computed from its current one.

    An in-place overwrite would lose the data if the job failed mid-write, so writes alternate
    between two folders (blue/green). The inactive folder is overwritten, then committed with a
    higher version marker. Until that marker exists, readers and retries see the previous version.
    """

    spark: SparkSession
    path: str
    file_format: str = "parquet"

    def exists(self) -> bool:
        return self.version() >= 0

    def version(self) -> int:
        """Return the current version, or -1 before the first write."""
        return self._state()[0]

    def read(self) -> DataFrame:
        version, active_path, _ = self._state()
        if version < 0:
            raise MissingTableError(f"no complete table at {self.path}")
        return Table(self.spark, active_path, self.file_format).read()

    def replace(self, df: DataFrame, version: int | None = None) -> int:
        """Write `df` as the given version, which defaults to the next one."""
        current_version, _, inactive_path = self._state()
        version = current_version + 1 if version is None else version
        if version <= current_version:
            raise ValueError(f"{self.path} is already at version {current_version}")
        row_count = overwrite(df, inactive_path, self.file_format)
        files.touch(
            self.spark, files.join(inactive_path, f"{_VERSION_MARKER}{version}")
        )
        return row_count

    def _state(self) -> tuple[int, str, str]:
        """Return the current version, the active folder and the inactive folder."""
        folders = (files.join(self.path, slot) for slot in ("blue", "green"))
        (_, inactive_path), (version, active_path) = sorted(
            (self._version_in(path), path) for path in folders
        )
        return version, active_path, inactive_path

    def _version_in(self, folder: str) -> int:
        markers = files.glob_names(
            self.spark, files.join(folder, f"{_VERSION_MARKER}*")
        )
        return max(
            (int(name.removeprefix(_VERSION_MARKER)) for name in markers), default=-1
        )


@dataclass(frozen=True)
class Warehouse:
    """A folder of Parquet or ORC tables, laid out as `root/layer/name`."""

    spark: SparkSession
    root: str
    file_format: str = "parquet"

    @classmethod
    def temporary(cls, spark: SparkSession, label: str) -> "Warehouse":
        """Create a warehouse on shared storage that is deleted when the application exits."""
        return cls(spark, create_scratch_folder(spark, label))

    def path(self, layer: str, name: str) -> str:
        return files.join(self.root, layer, name)

    def table(self, layer: str, name: str) -> Table:
        return Table(self.spark, self.path(layer, name), self.file_format)

    def updatable_table(self, layer: str, name: str) -> UpdatableTable:
        return UpdatableTable(self.spark, self.path(layer, name), self.file_format)

    def replace_all(
        self, layer: str, tables: Mapping[str, DataFrame]
    ) -> dict[str, int]:
        """Overwrite several tables in a layer concurrently and return their row counts."""
        writes = {
            name: partial(self.table(layer, name).replace, tables[name])
            for name in tables
        }
        return run_concurrently(self.spark, writes)


class ReadableTable(Protocol):
    """The read interface shared by all stored table types."""

    def exists(self) -> bool: ...

    def read(self) -> DataFrame: ...


def register_views(
    spark: SparkSession, tables: Mapping[str, ReadableTable]
) -> dict[str, DataFrame]:
    """Register a temporary view for each existing table and return the DataFrames by name.

    Views of missing tables are dropped so that SQL cannot read stale data from an earlier call.
    """
    views = {}
    for name, table in tables.items():
        if table.exists():
            views[name] = table.read()
            views[name].createOrReplaceTempView(name)
        else:
            spark.catalog.dropTempView(name)
    return views
