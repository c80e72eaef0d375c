"""Co-occurrence pair generation for baskets of any size.

Pairs are returned as (`basket`, `left`, `right`) rows, with `left < right`.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.cleaning import top_n_per_key
from tallyworks.operators.quality import count_by_keys
from tallyworks.session import get_shuffle_partitions
from tallyworks.sources.scratch import materialize, materialize_if_any

BLOCK_SIZE = 256

_SIDES = ("left", "right")


@dataclass(frozen=True)
class FrequentPairs:
    """Frequent pairs and their occurrences.

    `counts` holds each frequent pair with its support (basket count) in `n_rows`. `rows` holds
    every occurrence of every frequent pair, and may also include infrequent pairs.
    """

    counts: DataFrame
    rows: DataFrame


@dataclass(frozen=True)
class Baskets:
    """Baskets split by size, so that no single row or task holds an entire large basket.

    `small` has one row per `basket`, with at most `block_size` sorted `members`. `large` has one
    row per `basket` and `member`, with its count in `copies`; it is None if no basket is large.
    """

    small: DataFrame
    large: DataFrame | None
    block_size: int

    @classmethod
    def of(cls, df: DataFrame, block_size: int = BLOCK_SIZE) -> "Baskets":
        """Build from non-null (basket, member) rows. Eagerly scans them once to compute sizes."""
        df = df.toDF("basket", "member")
        oversized = materialize_if_any(
            count_by_keys(df, "basket").filter(F.col("n_rows") > block_size),
            "large-baskets",
        )
        large = None
        if oversized is not None:
            large = count_by_keys(
                df.join(oversized, "basket", "left_semi"), "basket", "member"
            )
            large = large.withColumnRenamed("n_rows", "copies")
            df = df.join(oversized, "basket", "left_anti")
        small = df.groupBy("basket").agg(
            F.sort_array(F.collect_list("member")).alias("members")
        )
        return cls(small, large, block_size)

    def among(self, basket_ids: DataFrame) -> "Baskets":
        """Filter to the baskets listed in the single-column DataFrame `basket_ids`."""
        selected_ids = basket_ids.toDF("basket")
        small, large = (
            None if df is None else df.join(selected_ids, "basket", "left_semi")
            for df in (self.small, self.large)
        )
        return replace(self, small=small, large=large)

    def stored_as_sets(self) -> "Baskets":
        """Deduplicate the members of each basket and materialize the result for reuse."""
        small = materialize(
            self.small.withColumn("members", F.array_distinct("members")), "sets"
        )
        if self.large is None:
            return replace(self, small=small)
        large = materialize(self.large.withColumn("copies", F.lit(1)), "sets")
        return replace(self, small=small, large=large)

    def ids(self) -> DataFrame:
        """Return the distinct `basket` ids."""
        ids = self.small.select("basket")
        return (
            ids
            if self.large is None
            else ids.union(self.large.select("basket").distinct())
        )

    def members(self) -> DataFrame:
        """Return (`basket`, `member`) rows. Assumes members are already deduplicated."""
        exploded = self.small.select("basket", F.explode("members").alias("member"))
        return (
            exploded
            if self.large is None
            else exploded.union(self.large.select("basket", "member"))
        )

    def pairs(self) -> DataFrame:
        """Generate all pairs, for outputs that need every pair. Sum `copies` to count duplicates.

        A small basket yields fewer than `block_size` rows per member. Large baskets are distributed
        across the cluster in tiles.
        """
        pairs = _explode_pairs(self.small).withColumn("copies", F.lit(1))
        if self.large is None:
            return pairs
        return pairs.union(
            _block_join_pairs(materialize(self.large, "baskets"), self.block_size)
        )

    def frequent_pairs(self, min_support: int) -> FrequentPairs:
        """Find exactly the pairs that co-occur in at least `min_support` baskets.

        Assumes members are already deduplicated. Unlike `pairs`, this avoids quadratic pair
        generation for the largest baskets by deferring up to `min_support - 1` of each member's
        largest. A frequent pair is still generated from its smallest shared basket, which neither
        member can have deferred. Only generated pairs are then looked up in the deferred baskets.
        """
        generated_pairs = _explode_pairs(self.small)
        is_frequent = F.col("n_rows") >= min_support
        if self.large is None:
            return FrequentPairs(
                count_by_keys(generated_pairs, *_SIDES).filter(is_frequent),
                generated_pairs,
            )

        deferred = _largest_baskets_per_member(self.large, min_support - 1)
        remaining = self.large.join(deferred, ["basket", "member"], "left_anti")
        generated_pairs = generated_pairs.union(
            _block_join_pairs(remaining, self.block_size).drop("copies")
        )
        candidates = _find_candidate_pairs(generated_pairs, deferred, min_support)
        deferred_pairs = _look_up_candidate_pairs(candidates, self.large)
        counts = (
            candidates.drop("to_check")
            .unionByName(count_by_keys(deferred_pairs, *_SIDES))
            .groupBy(*_SIDES)
            .agg(F.sum("n_rows").alias("n_rows"))
        )
        return FrequentPairs(
            counts.filter(is_frequent), generated_pairs.unionByName(deferred_pairs)
        )


def _explode_pairs(small_baskets: DataFrame) -> DataFrame:
    later_members = F.slice("members", F.col("index") + 2, F.size("members"))
    return (
        small_baskets.select("*", F.posexplode("members").alias("index", "left"))
        .select("basket", "left", F.explode(later_members).alias("right"))
        .filter(F.col("left") < F.col("right"))
    )


def _block_join_pairs(large_baskets: DataFrame, block_size: int) -> DataFrame:
    """Hash each basket into blocks of about `block_size` members and join every pair of blocks."""
    num_blocks = F.ceil(F.col("size") / block_size).cast("int")
    tile_keys = ["basket", "low", "high"]
    # Set the partition count explicitly. Otherwise AQE would coalesce partitions based on the
    # join's input size, which is a poor predictor of its output size.
    tiled = (
        _with_basket_size(large_baskets)
        .withColumn("own", F.pmod(F.xxhash64("member"), num_blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .withColumns(
            {"low": F.least("own", "other"), "high": F.greatest("own", "other")}
        )
        .repartition(get_shuffle_partitions(large_baskets.sparkSession), *tile_keys)
    )
    belongs_to_tile = (F.col("low") == F.col("high")) | (
        F.col("a.own") != F.col("b.own")
    )
    return (
        tiled.alias("a")
        .join(tiled.alias("b"), tile_keys)
        .filter(belongs_to_tile & (F.col("a.member") < F.col("b.member")))
        .select(
            "basket",
            F.col("a.member").alias("left"),
            F.col("b.member").alias("right"),
            (F.col("a.copies") * F.col("b.copies")).alias("copies"),
        )
    )


def _largest_baskets_per_member(large_baskets: DataFrame, limit: int) -> DataFrame:
    largest = top_n_per_key(
        _with_basket_size(large_baskets),
        ["member"],
        [F.desc("size"), "basket"],
        limit,
        "place",
    )
    return materialize(largest.select("basket", "member"), "held-baskets")


def _find_candidate_pairs(
    generated_pairs: DataFrame, deferred: DataFrame, min_support: int
) -> DataFrame:
    """Return pairs that meet `min_support`, or could with the deferred baskets in `to_check`."""
    deferred_by_member = deferred.groupBy("member").agg(
        F.collect_list("basket").alias("held")
    )
    deferred_by_member = materialize(deferred_by_member, "held-lists")
    pair_counts = count_by_keys(generated_pairs, *_SIDES)
    for side in _SIDES:
        pair_counts = pair_counts.join(
            deferred_by_member.toDF(side, f"{side}_held"), side, "left"
        )
    # A member with no deferred baskets is not in any large basket, so there is nothing to check.
    baskets_to_check = F.array_union("left_held", "right_held")
    max_support = F.col("n_rows") + F.coalesce(F.array_size(baskets_to_check), F.lit(0))
    candidates = pair_counts.filter(max_support >= min_support)
    return materialize(
        candidates.select(*_SIDES, "n_rows", baskets_to_check.alias("to_check")),
        "candidates",
    )


def _look_up_candidate_pairs(
    candidates: DataFrame, large_baskets: DataFrame
) -> DataFrame:
    matches = candidates.select(F.explode("to_check").alias("basket"), *_SIDES)
    for side in _SIDES:
        matches = matches.join(
            large_baskets.withColumnRenamed("member", side),
            ["basket", side],
            "left_semi",
        )
    return materialize(matches, "held-pairs")


def _with_basket_size(large_baskets: DataFrame) -> DataFrame:
    sizes = materialize(
        count_by_keys(large_baskets, "basket").toDF("basket", "size"), "basket-sizes"
    )
    return large_baskets.join(sizes, "basket")
