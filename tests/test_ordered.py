"""Test that range-partitioned operators match Spark window functions for any partition boundaries."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyworks.operators import ordered
from tallyworks.sources.literal import create_literal_df
from tests.support import assert_same_rows, collect_tuples

SCHEMA = "id int, shelf string, value bigint"

parametrize_slices = pytest.mark.parametrize("slices", [1, 4, 23])


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed data: one shelf and one value each cover half the rows; 1/6 of values are null."""
    rng = random.Random(2)
    shelves = ["hot"] * 6 + [None, None, "a", "b", "c", "d"]
    values = [5] * 30 + [None] * 10 + list(range(-10, 10))
    records = [
        (row_id, rng.choice(shelves), rng.choice(values)) for row_id in range(401)
    ]
    return create_literal_df(spark, records, SCHEMA)


@parametrize_slices
def test_row_numbers_are_consecutive_and_sorted(rows, slices):
    order_by = ["shelf", F.desc("value"), "id"]
    expected_df = rows.withColumn(
        "position", F.row_number().over(Window.orderBy(*order_by))
    )
    assert collect_tuples(
        ordered.with_row_number(rows, order_by, "position", slices)
    ) == collect_tuples(expected_df)


@pytest.mark.parametrize(("count", "tiles"), [(0, 4), (3, 4), (6, 4), (8, 4), (401, 7)])
def test_ntile_matches_window_function(rows, count, tiles):
    rows = rows.filter(F.col("id") < count)
    order_by = [F.desc("value"), "id"]
    assert_same_rows(
        ordered.with_ntile(rows, order_by, tiles, "tile", slices=5),
        rows.withColumn("tile", F.ntile(tiles).over(Window.orderBy(*order_by))),
    )


@parametrize_slices
@pytest.mark.parametrize("within", [[], ["shelf"]])
def test_dense_rank_matches_window_function(rows, within, slices):
    window = Window.partitionBy(*within).orderBy(F.desc("value"))
    assert_same_rows(
        ordered.with_dense_rank(rows, "value", "rank", within, slices),
        rows.withColumn("rank", F.dense_rank().over(window)),
    )


@parametrize_slices
def test_cumulative_sum_matches_window_function(rows, slices):
    cumulative_sum = F.sum("value").over(Window.orderBy(F.desc("value")))
    assert_same_rows(
        ordered.with_cumulative_sum(rows, "value", "so_far", "total", slices),
        rows.select("*", cumulative_sum, F.sum("value").over(Window.partitionBy())),
    )


@parametrize_slices
def test_gaps_match_window_function(rows, slices):
    def squared_difference(previous, current):
        return (current - previous) * (current - previous)

    rows = rows.dropna(subset="value")
    window = Window.partitionBy("shelf")
    expected_df = (
        rows.select(
            "shelf",
            "value",
            F.lag("value").over(window.orderBy("value")).alias("previous"),
        )
        .withColumn("gap", squared_difference(F.col("previous"), F.col("value")))
        .select("*", F.sum("gap").over(window), F.count("gap").over(window))
    )
    assert_same_rows(
        ordered.with_gaps(rows, "shelf", "value", squared_difference, slices),
        expected_df,
    )


def test_tied_rows_are_distributed_across_all_partitions(spark):
    tied_df = spark.range(8000).withColumn("value", F.lit(1))
    numbered_df = ordered.with_row_number(tied_df, ["value"], "position", slices=8)
    partition_sizes = [
        size
        for _, size in collect_tuples(
            numbered_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert len(partition_sizes) == 8
    assert max(partition_sizes) < 2000


def test_skewed_group_is_distributed_across_tasks(spark):
    skewed_df = spark.range(8000).withColumns(
        {"shelf": F.lit("hot"), "value": F.lit(1)}
    )
    ranked_df = ordered.with_dense_rank(skewed_df, "value", "rank", ["shelf"], slices=8)
    rows_per_task = [
        spark.read.parquet(task_output).count()
        for task_output in ranked_df.inputFiles()
    ]
    assert len(rows_per_task) == 8
    assert max(rows_per_task) < 2000


def test_broadcast_size_scales_with_partitions_not_groups(spark, monkeypatch):
    original_broadcast = F.broadcast
    broadcast_sizes = []

    def record_broadcast(df):
        broadcast_sizes.append(df.count())
        return original_broadcast(df)

    monkeypatch.setattr(F, "broadcast", record_broadcast)
    input_df = spark.range(9000).select(
        (F.col("id") % 3000).alias("shelf"), F.col("id").alias("value")
    )
    ordered.with_row_number(input_df, ["value"], "position", slices=6)
    ordered.with_dense_rank(input_df, "value", "rank", ["shelf"], slices=6)
    ordered.with_cumulative_sum(input_df, "value", "so_far", "total", slices=6)
    ordered.with_gaps(
        input_df,
        "shelf",
        "value",
        lambda previous, current: current - previous,
        slices=6,
    )

    assert len(broadcast_sizes) == 4
    assert max(broadcast_sizes) <= 2 * 6


@parametrize_slices
def test_running_sums_match_window_function(rows, slices):
    running_sum = F.zeroifnull(F.sum("value").over(Window.orderBy("value", "id")))
    assert_same_rows(
        ordered.with_running_sums(rows, ["value", "id"], {"sum": "value"}, slices),
        rows.withColumn("sum", running_sum),
    )


@pytest.mark.parametrize("within", [[], ["shelf"]])
def test_low_cardinality_rank_matches_window_function(rows, within):
    window = Window.partitionBy(*within).orderBy(F.desc("value"))
    assert_same_rows(
        ordered.with_low_cardinality_rank(rows, "value", "rank", within),
        rows.withColumn("rank", F.dense_rank().over(window)),
    )
