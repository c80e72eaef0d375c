"""Null handling, type conversion and deduplication."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tallyworks.functions.parsing import parse
from tallyworks.functions.text import quoted_col
from tallyworks.operators.keys import split_by_keys
from tallyworks.sources.scratch import materialize


def empty_text_to_null(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Replace empty strings with null in all string columns except those in `keep`."""
    target_cols = [name for name in df.columns if name not in keep]
    return df.replace("", None, subset=target_cols if keep else None)


def fill_missing_by_type(
    df: DataFrame, string_fill: str = "Unknown", numeric_fill: int = 0
) -> DataFrame:
    """Fill null or empty strings with `string_fill` and null or NaN numbers with `numeric_fill`."""
    return df.replace("", string_fill).fillna(string_fill).fillna(numeric_fill)


def convert_columns(df: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Parse string columns into the given types. Unparseable values become null."""
    return df.withColumns(
        {name: parse(quoted_col(name), data_type) for name, data_type in types.items()}
    )


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row by the `order` columns. Nulls sort first.

    Null keys are grouped together. The remaining columns break ties, so the result is independent
    of input order. Map-side aggregation emits one row per key per task, even for hot keys.
    """
    return _deduplicate_by_key(F.min, df, keys, order)


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate like `keep_first`, but keep the last row in sort order."""
    return _deduplicate_by_key(F.max, df, keys, order)


def build_sort_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Column:
    """Build a struct of non-key columns that sorts by `order`, then by the rest in schema order."""
    return F.struct(
        *order, *[name for name in df.columns if name not in (*keys, *order)]
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    output_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key, with a 1-based row number in `output_col`.

    Spark also applies the `row_number` limit before the shuffle, so each map task emits at most
    `limit` rows per key, even for hot keys.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= limit)


def fill_nulls_from_lookup(
    df: DataFrame, target_col: str, lookup: DataFrame, key: str, value: str
) -> DataFrame:
    """Fill nulls in `target_col` with `value` from a lookup table that has one row per `key`."""
    fallback = lookup.select(key, F.col(value).alias("_fallback"))
    filled = df.join(fallback, key, "left").withColumn(
        target_col, F.coalesce(target_col, "_fallback")
    )
    return filled.select(df.columns)


def find_orphans(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return child rows whose foreign key is null or has no matching parent."""
    return child_df.join(parent_df.select(key), key, "left_anti").select(
        child_df.columns
    )


def drop_orphans(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return child rows whose foreign key matches a parent."""
    return child_df.join(parent_df.select(key), key, "left_semi").select(
        child_df.columns
    )


def split_orphans(
    child_df: DataFrame, parent_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Return the results of `find_orphans` and `drop_orphans` using one join of distinct keys."""
    missing_keys = materialize(
        find_orphans(child_df.select(key).distinct(), parent_df, key), "missing-keys"
    )
    return split_by_keys(child_df, missing_keys)


def _deduplicate_by_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    deduplicated = df.groupBy(*keys).agg(
        agg_func(build_sort_key(df, keys, order)).alias("_kept")
    )
    return deduplicated.select(*keys, "_kept.*").select(df.columns)
