"""Skew-resistant window functions for groups of any size, including an entire table.

A standard window processes each group in one task. These functions instead range-partition the rows
into slices of roughly equal size, splitting hot keys and ties where needed. The window is evaluated
per slice, and the result is materialized to fix the sampled partition boundaries. Cross-slice state
is then joined from a carry table, which has about one row per slice and so can be broadcast.

`slices` sets the number of range partitions and defaults to the session's shuffle settings.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyworks.session import get_shuffle_partitions
from tallyworks.sources.scratch import checkpoint, materialize

_SLICE_COLUMN = "_slice"


def with_row_number(
    df: DataFrame,
    order: Sequence[Column | str],
    output_col: str,
    slices: int | None = None,
) -> DataFrame:
    """Add a global 1-based row number. The result is sorted within and across partitions."""
    numbered = _with_position_and_total(
        checkpoint(_sort_within_slices(df, order, slices))
    )
    return numbered.select(*df.columns, F.col("_position").alias(output_col))


def with_ntile(
    df: DataFrame,
    order: Sequence[Column | str],
    num_tiles: int,
    output_col: str,
    slices: int | None = None,
) -> DataFrame:
    """Add a global `ntile`: split the ordered rows into near-equal groups, larger groups first."""
    index = F.col("_position") - 1
    total = F.col("_total")
    base_size = _div(total, F.lit(num_tiles))
    num_large_tiles = total % num_tiles
    tile = F.when(
        index < num_large_tiles * (base_size + 1), _div(index, base_size + 1)
    ).otherwise(_div(index - num_large_tiles, base_size))
    numbered = _with_position_and_total(
        materialize(_sort_within_slices(df, order, slices), "tiles")
    )
    return numbered.select(*df.columns, (tile + 1).cast("int").alias(output_col))


def with_dense_rank(
    df: DataFrame,
    value_col: str,
    output_col: str,
    within: Sequence[str] = (),
    slices: int | None = None,
) -> DataFrame:
    """Add the dense rank of `value_col` within each group, in descending order with nulls last."""
    slice_window = Window.partitionBy(_SLICE_COLUMN, *within).orderBy(F.desc(value_col))
    ranked = _assign_slices(df, [*within, F.desc(value_col)], slices).withColumn(
        "_rank", F.dense_rank().over(slice_window)
    )
    ranked = materialize(ranked, "ranks")

    # Offset each slice by the ranks completed in earlier slices. A tie that continues into the
    # next slice is not counted yet. A group's first slice has no predecessor, so it has no carry.
    slice_stats = ranked.groupBy(_SLICE_COLUMN, *within).agg(
        F.max("_rank").alias("_ranks"),
        F.min_by(value_col, "_rank").alias("_first"),
        F.max_by(value_col, "_rank").alias("_last"),
    )
    carry_window = Window.partitionBy(*within).orderBy(_SLICE_COLUMN)
    tie_spans_slices = F.col("_last").eqNullSafe(F.lead("_first").over(carry_window))
    carries = (
        slice_stats.withColumn(
            "_closed", F.col("_ranks") - tie_spans_slices.cast("int")
        )
        .withColumn("_before", F.sum("_closed").over(_preceding_frame(carry_window)))
        .filter(F.col("_before").isNotNull())
    )
    rank = F.col("_rank") + F.coalesce("_before", F.lit(0))
    return _join_carries(ranked, carries, within).select(
        *df.columns, rank.cast("int").alias(output_col)
    )


def with_low_cardinality_rank(
    df: DataFrame, value_col: str, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Rank like `with_dense_rank`, for a low-cardinality column such as a rounded percentage.

    Only distinct values are sorted, so window partitions stay small.
    """
    df = materialize(df, "rates")
    join_key = F.struct(*within, value_col).alias("_level")
    rank = F.dense_rank().over(Window.partitionBy(*within).orderBy(F.desc(value_col)))
    ranks = (
        df.select(*within, value_col)
        .distinct()
        .select(join_key, rank.alias(output_col))
    )
    return df.select("*", join_key).join(ranks, "_level").drop("_level")


def with_cumulative_sum(
    df: DataFrame,
    value_col: str,
    output_col: str,
    total_col: str,
    slices: int | None = None,
) -> DataFrame:
    """Add the cumulative sum of `value_col` in descending order, and the grand total.

    Tied rows share a cumulative sum. Rows with a null value sort last and get the grand total.
    """
    slice_window = Window.partitionBy(_SLICE_COLUMN).orderBy(F.desc(value_col))
    partial_sums = _assign_slices(df, [F.desc(value_col)], slices).withColumns(
        {
            "_running": F.sum(value_col).over(slice_window),
            "_rank": F.dense_rank().over(slice_window),
        }
    )
    partial_sums = materialize(partial_sums, "sums")

    # Offset every row by the totals of earlier slices. Rows with a slice's last value also need
    # the sum of any tied rows at the start of later slices.
    slice_stats = partial_sums.groupBy(_SLICE_COLUMN).agg(
        F.min_by(value_col, "_rank").alias("_first"),
        F.max_by(value_col, "_rank").alias("_last"),
        F.min_by("_running", "_rank").alias("_opening_tie"),
        F.max_by("_running", "_rank").alias("_sum"),
    )
    carry_window = Window.orderBy(_SLICE_COLUMN)
    tie_window = Window.partitionBy("_first").orderBy(F.desc(_SLICE_COLUMN))
    tie_spans_slices = F.col("_last") == F.lead("_first").over(carry_window)
    carries = slice_stats.withColumn(
        "_tie", F.sum("_opening_tie").over(tie_window)
    ).select(
        _SLICE_COLUMN,
        "_last",
        F.sum("_sum").over(_preceding_frame(carry_window)).alias("_before"),
        F.when(tie_spans_slices, F.lead("_tie").over(carry_window)).alias(
            "_rest_of_tie"
        ),
        F.sum("_sum").over(_unbounded_frame(carry_window)).alias(total_col),
    )
    remaining_tie_sum = F.when(
        F.col(value_col) == F.col("_last"), F.col("_rest_of_tie")
    )
    cumulative = _null_safe_add(
        _null_safe_add(F.col("_before"), F.col("_running")), remaining_tie_sum
    )
    return _join_carries(partial_sums, carries).select(
        *df.columns, cumulative.alias(output_col), total_col
    )


def with_running_sums(
    df: DataFrame,
    order: Sequence[Column | str],
    sum_cols: Mapping[str, str],
    slices: int | None = None,
) -> DataFrame:
    """Add running sums that include the current row. `sum_cols` maps output to input columns.

    Nulls count as 0. Rows that tie on `order` are accumulated one at a time, in arbitrary order.
    """
    slice_window = Window.partitionBy(_SLICE_COLUMN).orderBy(*order)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partial_sums = _assign_slices(df, order, slices).withColumns(
        {
            name: F.sum(value_col).over(running_window)
            for name, value_col in sum_cols.items()
        }
    )
    partial_sums = materialize(partial_sums, "sums")

    carry_window = _preceding_frame(Window.orderBy(_SLICE_COLUMN))
    carries = partial_sums.groupBy(_SLICE_COLUMN).agg(
        *[
            F.sum(F.sum(value_col)).over(carry_window).alias(f"_before_{name}")
            for name, value_col in sum_cols.items()
        ]
    )
    totals = [
        (F.zeroifnull(f"_before_{name}") + F.zeroifnull(name)).alias(name)
        for name in sum_cols
    ]
    return _join_carries(partial_sums, carries).select(*df.columns, *totals)


def with_gaps(
    df: DataFrame,
    key: str,
    time_col: str,
    gap_func: Callable[[Column, Column], Column],
    slices: int | None = None,
) -> DataFrame:
    """Compute the gap between consecutive rows of each key. `time_col` must not be null.

    Returns `key`, `time_col`, the lagged time `previous`, and `gap`, which is `gap_func` applied to
    the two times. `previous` and `gap` are null on a key's first row. `gap_sum` and `gap_count`
    aggregate all gaps for the key.
    """
    slice_window = Window.partitionBy(_SLICE_COLUMN, key).orderBy(time_col)
    gap = gap_func(F.col("previous"), F.col(time_col))
    lagged = (
        _assign_slices(df, [key, time_col], slices)
        .select(
            _SLICE_COLUMN,
            key,
            time_col,
            F.lag(time_col).over(slice_window).alias("previous"),
        )
        .withColumns(
            {
                "_last": F.max(time_col).over(_unbounded_frame(slice_window)),
                "_sum": F.sum(gap).over(_unbounded_frame(slice_window)),
                "_rows": F.count("*").over(_unbounded_frame(slice_window)),
            }
        )
    )
    lagged = materialize(lagged, "gaps")

    # Use the first row of each (slice, key) as its summary. Only keys that span multiple slices
    # need a carry: the last time in the previous slice, and the totals across all slices.
    carry_window = Window.partitionBy(key).orderBy(_SLICE_COLUMN)
    carries = (
        lagged.filter(F.col("previous").isNull())
        .withColumn("previous", F.lag("_last").over(carry_window))
        .select(
            _SLICE_COLUMN,
            key,
            F.col("previous").alias("_carried"),
            F.sum(_null_safe_add(F.col("_sum"), gap))
            .over(_unbounded_frame(carry_window))
            .alias("_key_sum"),
            F.sum("_rows").over(_unbounded_frame(carry_window)).alias("_key_rows"),
            F.count("*").over(_unbounded_frame(carry_window)).alias("_parts"),
        )
        .filter(F.col("_parts") > 1)
    )
    return (
        _join_carries(lagged, carries, [key])
        .withColumn("previous", F.coalesce("previous", "_carried"))
        .select(
            key,
            time_col,
            "previous",
            gap.alias("gap"),
            F.coalesce("_key_sum", "_sum").alias("gap_sum"),
            (F.coalesce("_key_rows", "_rows") - 1).alias("gap_count"),
        )
    )


def _range_partition(
    df: DataFrame, order: Sequence[Column | str], slices: int | None
) -> DataFrame:
    """Range-partition by `order` followed by a row hash, so ties can span partitions."""
    keys = [*order, F.xxhash64(*df.columns)]
    return (
        df.repartitionByRange(slices, *keys) if slices else df.repartitionByRange(*keys)
    )


def _assign_slices(
    df: DataFrame, order: Sequence[Column | str], slices: int | None
) -> DataFrame:
    """Assign slice ids and give each slice its own task, avoiding hash partitioning collisions."""
    partitioned = _range_partition(df, order, slices).withColumn(
        _SLICE_COLUMN, F.spark_partition_id()
    )
    return partitioned.repartitionById(
        slices or get_shuffle_partitions(df.sparkSession), _SLICE_COLUMN
    )


def _sort_within_slices(
    df: DataFrame, order: Sequence[Column | str], slices: int | None
) -> DataFrame:
    """Sort with a single shuffle and add an `_id` that is consecutive within each slice."""
    id_cols = {
        _SLICE_COLUMN: F.spark_partition_id(),
        "_id": F.monotonically_increasing_id(),
    }
    return (
        _range_partition(df, order, slices)
        .sortWithinPartitions(*order)
        .withColumns(id_cols)
    )


def _with_position_and_total(sorted_df: DataFrame) -> DataFrame:
    """Add `_position` and the row count `_total` to materialized `_sort_within_slices` output."""
    slice_stats = sorted_df.groupBy(_SLICE_COLUMN).agg(
        F.count("*").alias("_rows"), F.max("_id").alias("_last")
    )
    carry_window = Window.orderBy(_SLICE_COLUMN)
    carries = slice_stats.select(
        _SLICE_COLUMN,
        (F.sum("_rows").over(carry_window) - F.col("_last")).alias("_shift"),
        F.sum("_rows").over(_unbounded_frame(carry_window)).alias("_total"),
    )
    return _join_carries(sorted_df, carries).withColumn(
        "_position", F.col("_id") + F.col("_shift")
    )


def _join_carries(
    df: DataFrame, carries: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Broadcast join `carries`, which has at most two rows per slice, on slice and group."""
    key_aliases = {key: f"_carry_{key}" for key in (_SLICE_COLUMN, *within)}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        F.broadcast(carries.withColumnsRenamed(key_aliases)), join_condition, "left"
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _null_safe_add(left: Column, right: Column) -> Column:
    """Add two columns with SQL `sum` semantics: ignore nulls, and return null if both are null."""
    return F.coalesce(left + right, left, right)


def _div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
