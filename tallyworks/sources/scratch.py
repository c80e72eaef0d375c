"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyworks.errors import ConfigurationError
from tallyworks.sources import files

# Zstandard compresses IDs and other strings much better than Snappy, the Parquet default.
COMPRESSION = "zstd"

_CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach: `spark.checkpoint.dir`.

    Only a local session may do without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(_CHECKPOINT_DIR_CONF_KEY, None) or checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise ConfigurationError(
                f"set {_CHECKPOINT_DIR_CONF_KEY} to a folder on shared storage"
            )
        folder = _create_unique_folder(spark, tempfile.gettempdir(), "tallyworks")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    return _create_unique_folder(spark, get_shared_folder(spark), label)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to Parquet on shared storage and return a DataFrame that reads them back.

    Downstream steps get column pruning and accurate size statistics for join planning. Materialize
    an aggregate before joining it back to rows with a hot key: Spark splits a skewed join only if
    it shuffles both sides, and it does not reshuffle an aggregate already grouped by the join key.
    """
    spark = rows.sparkSession
    path = create_scratch_folder(spark, label)
    rows.write.mode("append").parquet(path, compression=COMPRESSION)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _MATERIALIZED_PATHS[materialized_df] = path
    return materialized_df


def materialize_if_any(rows: DataFrame, label: str) -> DataFrame | None:
    """Like `materialize`, but return None if there are no rows."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, F.count("*").alias("rows")), label
    )
    if observation.get["rows"]:
        return materialized_df
    release(materialized_df)
    return None


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from `materialize`. They must not be read afterwards."""
    for df in dfs:
        files.remove_temporary_folder(df.sparkSession, _MATERIALIZED_PATHS.pop(df))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to shared storage, preserving partitioning and sort order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame used by several writes. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _create_unique_folder(spark: SparkSession, parent: str, label: str) -> str:
    return files.make_temporary_folder(
        spark, files.join(parent, f"{label}-{uuid4().hex}")
    )
