"""Tiled pairwise comparison within buckets of any size, without materializing all pairs.

Each bucket is split into parts of bounded load, and a tile is a pair of parts. A task compares a
tile in memory and emits at most one edge per member.

Members are `settled` if comparing them with each other would be redundant. They are compared only
with unsettled members, so the cost of a large group of duplicates is roughly linear in its size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.sources.scratch import materialize

TILE_KEYS = ("bucket", "low_part", "high_part")


def deal_into_tiles(members: DataFrame, capacity: int) -> DataFrame:
    """Replicate each row of `bucket`, `node`, `settled` and `load` to every tile it belongs to.

    Adds the `TILE_KEYS` columns and the member's `part`. Each part's load is about `capacity`.
    """

    def count_parts(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, F.col("load")).otherwise(0)) / capacity)

    bucket_sizes = (
        members.groupBy("bucket")
        .agg(
            count_parts(~F.col("settled")).alias("loose_parts"),
            count_parts(F.col("settled")).alias("settled_parts"),
            F.count("*").alias("members"),
        )
        .filter((F.col("loose_parts") > 0) & (F.col("members") > 1))
    )
    return replicate_to_tiles(
        members.join(materialize(bucket_sizes, "buckets"), "bucket"), members.columns
    )


def replicate_to_tiles(members: DataFrame, columns: list[str]) -> DataFrame:
    """Hash each member to a part and replicate its `columns` to every tile of that part.

    `members` must already have its bucket's part counts in `loose_parts` and `settled_parts`.
    """
    is_settled = F.col("settled")
    unsettled_parts = F.col("loose_parts")
    settled_parts = F.col("settled_parts")
    node_hash = F.xxhash64("node")
    part = F.when(
        is_settled, unsettled_parts + F.pmod(node_hash, settled_parts)
    ).otherwise(F.pmod(node_hash, unsettled_parts))
    num_tiles = F.when(is_settled, unsettled_parts).otherwise(
        unsettled_parts + settled_parts
    )
    return (
        members.filter(unsettled_parts > 0)
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .select(
            *columns,
            "part",
            F.least("part", "other").alias("low_part"),
            F.greatest("part", "other").alias("high_part"),
        )
    )


def split_tile(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two parts and a mask that selects each pair once."""
    part = tile["part"].to_numpy()
    low = tile["low_part"][0]
    high = tile["high_part"][0]
    left = np.flatnonzero(part == low.as_py())
    right = np.flatnonzero(part == high.as_py())
    pair_mask = np.ones((len(left), len(right)), bool)
    return left, right, np.triu(pair_mask, 1) if low == high else pair_mask


def find_component_roots(count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the lowest row index in the connected component of each of `count` rows."""
    root = np.arange(count)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    return root
