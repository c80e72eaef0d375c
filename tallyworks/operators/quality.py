"""Data profiling and quality checks. Each scans its table once and aggregates before shuffling."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType, StructField

from tallyworks.functions.parsing import parse
from tallyworks.functions.text import quoted_col


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type, null counts and the table's dimensions.

    NaN and empty strings are counted as null.
    """
    fields = df.schema.fields
    totals = df.agg(
        F.count("*").alias("row_count"),
        F.array(*[F.count_if(_has_value(field)) for field in fields]).alias("filled"),
    )
    index = F.col("index")
    return totals.select(
        "row_count", F.posexplode("filled").alias("index", "filled")
    ).select(
        F.lit([field.name for field in fields])[index].alias("column_name"),
        (index + 1).alias("column_position"),
        F.lit([field.dataType.simpleString() for field in fields])[index].alias(
            "data_type"
        ),
        "row_count",
        F.lit(len(fields)).alias("column_count"),
        F.col("filled").alias("non_null_count"),
        (F.col("row_count") - F.col("filled")).alias("null_count"),
    )


def value_counts(df: DataFrame, *columns: str) -> DataFrame:
    """Count the values of string columns, including null: `column_name`, `label`, `n_rows`."""
    unpivoted = df.unpivot([], list(columns), "column_name", "label")
    return count_by_keys(unpivoted, "column_name", "label")


def count_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the row count, `n_rows`, for each combination of keys."""
    return df.groupBy(*keys).agg(F.count("*").alias("n_rows"))


def named_counts(df: DataFrame, **counts: Column) -> DataFrame:
    """Evaluate several aggregates in one pass and unpivot them to `check_name` and `n_rows`."""
    totals = df.agg(
        *[F.coalesce(count, F.lit(0)).alias(name) for name, count in counts.items()]
    )
    return totals.unpivot([], list(counts), "check_name", "n_rows")


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of `key` that occur more than once, with their count in `n_rows`."""
    return count_by_keys(df, key).filter(F.col("n_rows") > 1)


def key_violations(
    tables: Mapping[str, DataFrame], foreign_keys: Iterable[tuple[str, str]]
) -> DataFrame:
    """Return one row per duplicate primary key or orphaned foreign key, with its row count.

    A table's primary key is its first column, which must be a string. `foreign_keys` contains
    (child, parent) table names. The child's foreign key column has the same name as the parent's
    primary key, and may be null or empty.
    """

    def format_violations(
        key_counts: DataFrame, table: str, key: str, violation: str
    ) -> DataFrame:
        return key_counts.select(
            F.lit(table).alias("table_name"),
            F.lit(key).alias("column_name"),
            F.col(key).alias("key_value"),
            F.lit(violation).alias("violation"),
            "n_rows",
        )

    violations = []
    for name, df in tables.items():
        key = df.columns[0]
        violations.append(
            format_violations(find_duplicate_keys(df, key), name, key, "duplicate_key")
        )
    for child, parent in foreign_keys:
        key = tables[parent].columns[0]
        child_keys = count_by_keys(tables[child].filter(F.col(key) != ""), key)
        orphan_keys = child_keys.join(tables[parent], key, "left_anti")
        violations.append(format_violations(orphan_keys, child, key, "missing_parent"))
    return union_all(violations)


def unreadable_values(df: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Return non-empty strings that fail to parse: `column_name`, `raw_value`, `n_rows`."""
    failures = [
        F.when(parse(F.col(name), data_type).isNull(), F.col(name)).alias(name)
        for name, data_type in types.items()
    ]
    unpivoted = df.select(failures).unpivot([], list(types), "column_name", "raw_value")
    return count_by_keys(
        unpivoted.filter(F.col("raw_value") != ""), "column_name", "raw_value"
    )


def _has_value(field: StructField) -> Column:
    value = quoted_col(field.name)
    if isinstance(field.dataType, StringType):
        return value != ""
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return value.isNotNull() & ~F.isnan(value)
    return value.isNotNull()
