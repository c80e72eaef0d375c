"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallyworks.sources.partitioned import NUM_PARTITIONS_CONF_KEY, RANGE_WIDTH_CONF_KEY
from tallyworks.sources.schemas import RAW_SCHEMAS

Rows = Sequence[Mapping[str, object]]


def large_table_session(spark: SparkSession) -> SparkSession:
    """Create a session that simulates large tables: multiple partitions and no auto-broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 5)
    return session


def narrow_key_range_session(spark: SparkSession) -> SparkSession:
    """Create a session whose keyed tables use eight partitions and ten consecutive IDs per range."""
    session = spark.newSession()
    session.conf.set(NUM_PARTITIONS_CONF_KEY, 8)
    session.conf.set(RANGE_WIDTH_CONF_KEY, 10)
    return session


def make_arrow_table(table: str, rows: Rows) -> pa.Table:
    """Build an Arrow table with the raw table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(RAW_SCHEMAS[table]))


def raw_frame(spark: SparkSession, table: str, rows: Rows = ()) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), RAW_SCHEMAS[table])


def write_parquet_tables(data_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write every raw table as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name in RAW_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def csv_record(values: Iterable[object]) -> str:
    """Format a CSV record. Nulls are empty; empty strings and text with delimiters or quotes are quoted."""

    def quote_field(text: str) -> str:
        is_plain = text and set(text).isdisjoint('",\n\r')
        return text if is_plain else '"' + text.replace('"', '""') + '"'

    return ",".join(
        "" if value is None else quote_field(str(value)) for value in values
    )


def write_csv_file(path: Path, table: str, rows: Rows, line_end: str = "\n") -> None:
    column_names = RAW_SCHEMAS[table].names
    records = [column_names, *[map(row.get, column_names) for row in rows]]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        "".join(csv_record(record) + line_end for record in records).encode()
    )


def write_csv_tables(data_dir: Path, tables: Mapping[str, Rows]) -> str:
    for name, rows in tables.items():
        write_csv_file(data_dir / f"{name}.csv", name, rows)
    return str(data_dir)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, in the order Spark returns them."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared approximately."""
    actual, expected = (
        sorted(
            collect_tuples(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row == tuple(_approx_value(value) for value in expected_row)


def assert_matches_sql(
    columns: Sequence[str], rows: Iterable, sql: str, data_dir: str
) -> None:
    """Assert that columns and rows match a DuckDB query over the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        cursor = connection.execute(sql)
        assert list(columns) == [column[0] for column in cursor.description]
        assert_same_rows(rows, cursor.fetchall())


def list_data_files(directory: Path | str) -> set[Path]:
    """List Parquet files recursively. Rewritten files can be detected by their new names."""
    return set(Path(directory).rglob("*.parquet"))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row: tuple) -> tuple:
    def normalize_value(value):
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.9g}"))
        return (0, 0) if value is None else (1, value)

    return tuple(normalize_value(value) for value in row)


def _approx_value(value):
    if isinstance(value, float):
        return pytest.approx(value, rel=1e-12, nan_ok=True)
    return value
