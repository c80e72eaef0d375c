"""Read raw tables stored in a data folder as `NAME.parquet` or `NAME.csv` (a file or a folder).

Bad records in a CSV table never fail a job. Records with the wrong field count are rejected, and
values that cannot be parsed become null. Both are counted in the log and available for inspection.
"""

import logging
from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.errors import MissingTableError
from tallyworks.functions.parsing import parse_field
from tallyworks.operators.quality import union_all
from tallyworks.session import run_concurrently, tune_joins
from tallyworks.sources import csv_records, files
from tallyworks.sources.csv_records import FILE_NAME, MALFORMED
from tallyworks.sources.literal import create_literal_df
from tallyworks.sources.schemas import RAW_SCHEMAS, TEXT
from tallyworks.sources.scratch import materialize
from tallyworks.sources.tables import Table

log = logging.getLogger(__name__)

# Placeholders for a missing number or date. These do not count as parse failures.
MISSING_VALUES = ("", "n/a")

_UNPARSEABLE_COLUMN = "unreadable_values"
_REJECTED_RECORDS_SCHEMA = "table_name string, file_name string, first_field string, field_count int, record string"
_UNPARSEABLE_VALUES_SCHEMA = (
    "table_name string, record_id string, column_name string, raw_value string"
)


class _ParsedTable(NamedTuple):
    """The typed rows of a CSV table, with its rejected records and unparseable values, if any."""

    rows: DataFrame
    rejected: DataFrame | None
    unreadable: DataFrame | None


class RawFolder:
    """Reader for the raw tables in a folder. Each CSV table is parsed once and then reused."""

    def __init__(self, spark: SparkSession, path: str):
        tune_joins(spark)
        self.spark, self.path = spark, path
        self._parsed: dict[str, _ParsedTable] = {}

    def has(self, name: str) -> bool:
        return self._find(name) is not None

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema. A mismatched CSV header is an error."""
        path = self._locate(name)
        schema = RAW_SCHEMAS[name]
        if not path.endswith(".csv"):
            return self.spark.read.schema(schema).parquet(path)
        if name not in self._parsed:
            self._parsed[name] = _parse_csv_table(self.spark, path, schema)
        return self._parsed[name].rows

    def read_all(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read several tables concurrently."""
        return run_concurrently(
            self.spark, {name: partial(self.read, name) for name in names}
        )

    def store_as_delivered(
        self, name: str, write_fn: Callable[[DataFrame], int], rejects_table: Table
    ) -> int:
        """Call `write_fn` on a table with its source columns and return the result.

        CSV columns are read as strings. Malformed records stay in the output and are also written
        to `rejects_table`. That takes a second scan of the files only if such records exist.
        """
        path, rejected_dfs = self._locate(name), {}
        if path.endswith(".csv"):
            header = (
                csv_records.read_header(self.spark, path) or RAW_SCHEMAS[name].names
            )
            field_names = [f"field_{index}" for index in range(len(header))]
            records_df = csv_records.read_records(self.spark, path, header)
            fields_df = csv_records.split_fields(records_df, field_names)
            observation = Observation()
            observed_df = fields_df.observe(
                observation, F.count(MALFORMED).alias("count")
            )
            row_count = write_fn(observed_df.select(field_names).toDF(*header))
            if malformed_count := observation.get["count"]:
                log.warning(
                    "%s: %d records have a wrong number of fields",
                    path,
                    malformed_count,
                )
                rejected_dfs[name] = csv_records.rejected(fields_df)
        else:
            row_count = write_fn(self.spark.read.parquet(path))
        rejects_table.replace(self._listed(rejected_dfs, _REJECTED_RECORDS_SCHEMA))
        return row_count

    def faults(self) -> dict[str, DataFrame]:
        """Return the full `rejected_records` and the `unreadable_values` found by `read` so far."""
        rejected_dfs = {name: table.rejected for name, table in self._parsed.items()}
        unparseable_dfs = {
            name: table.unreadable for name, table in self._parsed.items()
        }
        return {
            "rejected_records": self._listed(rejected_dfs, _REJECTED_RECORDS_SCHEMA),
            "unreadable_values": self._listed(
                unparseable_dfs, _UNPARSEABLE_VALUES_SCHEMA
            ),
        }

    def _listed(self, tables: dict[str, DataFrame | None], schema: str) -> DataFrame:
        tagged_dfs = [
            df.select(F.lit(name).alias("table_name"), "*")
            for name, df in tables.items()
            if df is not None
        ]
        return (
            union_all(tagged_dfs)
            if tagged_dfs
            else create_literal_df(self.spark, [], schema)
        )

    def _find(self, name: str) -> str | None:
        paths = (
            files.join(self.path, f"{name}.{suffix}") for suffix in ("parquet", "csv")
        )
        return next((path for path in paths if files.exists(self.spark, path)), None)

    def _locate(self, name: str) -> str:
        path = self._find(name)
        if path is None:
            raise MissingTableError(
                f"{self.path} holds neither {name}.parquet nor {name}.csv"
            )
        return path


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return RawFolder(spark, data_dir).read(name)


def cast_columns(schema: StructType) -> list[Column]:
    """Cast the output of `split_fields` to `schema`. Only malformed records keep a file name."""
    file_name = F.when(F.col(MALFORMED).isNotNull(), F.col(FILE_NAME))
    typed_cols = [
        parse_field(F.col(field.name), field.dataType).alias(field.name)
        for field in schema
    ]
    return [*typed_cols, file_name.alias(FILE_NAME), F.col(MALFORMED)]


def _parse_csv_table(
    spark: SparkSession, path: str, schema: StructType
) -> _ParsedTable:
    records_df = csv_records.read_records(spark, path, schema.names)
    typed_df = csv_records.split_fields(records_df, schema.names).select(
        *cast_columns(schema), F.struct(*schema.names).alias("texts")
    )
    observation = Observation()
    typed_df = typed_df.withColumn(_UNPARSEABLE_COLUMN, _cast_failures(schema)).drop(
        "texts"
    )
    metrics = [F.count(name).alias(name) for name in (MALFORMED, _UNPARSEABLE_COLUMN)]
    parsed_df = materialize(typed_df.observe(observation, *metrics), "parsed")
    malformed_count = observation.get[MALFORMED]
    unparseable_count = observation.get[_UNPARSEABLE_COLUMN]
    if malformed_count or unparseable_count:
        message = "%s: %d records have a wrong number of fields, and %d have unreadable values"
        log.warning(message, path, malformed_count, unparseable_count)
    return _ParsedTable(
        csv_records.filter_well_formed(parsed_df).select(schema.names),
        csv_records.rejected(parsed_df) if malformed_count else None,
        (
            parsed_df.select(F.inline(_UNPARSEABLE_COLUMN)).dropna(subset="raw_value")
            if unparseable_count
            else None
        ),
    )


def _cast_failures(schema: StructType) -> Column:
    """Build an array with one entry per non-string column, with the raw value if its cast failed.

    The result is null if no cast failed or the record is malformed.
    """
    entries, any_failed = [], F.lit(False)
    for name in (field.name for field in schema if field.dataType != TEXT):
        raw_value = F.col("texts")[name]
        cast_failed = F.col(name).isNull() & ~raw_value.isin(*MISSING_VALUES)
        entries.append(
            F.struct(
                F.col("texts")[schema.names[0]],
                F.lit(name),
                F.when(cast_failed, raw_value),
            )
        )
        any_failed |= cast_failed
    failures = F.when(any_failed & F.col(MALFORMED).isNull(), F.array(*entries))
    return failures.cast(
        "array<struct<record_id: string, column_name: string, raw_value: string>>"
    )
