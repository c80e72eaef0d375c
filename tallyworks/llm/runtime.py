"""Spark session configuration and UDF helpers for the corpus operators."""

import os
from collections.abc import Callable
from contextlib import AbstractContextManager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.arrays import CHUNK_BYTES, iter_chunks
from tallyworks.session import settings_applied, tune_joins

_IMPORT_ROOT = str(Path(__file__).parents[2])


def configure_session(spark: SparkSession) -> None:
    """Enable skew join handling and add this package to the Python workers' `PYTHONPATH`.

    The path entry is for local sessions running from a checkout. On a cluster, the package is
    distributed with `--py-files`.
    """
    tune_joins(spark)
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if _IMPORT_ROOT not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, _IMPORT_ROOT])


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this context, delete shuffle files when a query ends, not at garbage collection."""
    settings = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    return settings_applied(spark, settings)


def text_or_empty(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with replacement characters."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def map_texts(
    function: Callable[[pa.Array], pa.Array],
    text: Column | str,
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply a vectorised function to `text_or_empty(text)` in chunks of about `chunk_bytes`."""
    configure_session(SparkSession.active())

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(chunk) for chunk in iter_chunks(texts, chunk_bytes)]
        )

    return F.arrow_udf(apply_in_chunks, result_type)(text_or_empty(text))
