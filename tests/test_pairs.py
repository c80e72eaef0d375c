"""Test that pair generation matches a brute-force search for both small and large baskets."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tallyworks.operators.pairs import Baskets
from tallyworks.sources.literal import create_literal_df
from tests.support import assert_same_rows, collect_tuples

_rng = random.Random(3)
BASKET_CONTENTS = {
    basket: _rng.choices(range(40), k=size)
    for basket, size in enumerate([1, 2, 3, 4, 5] * 12 + [9, 9, 14, 20, 20, 33, 90])
}


def make_baskets(spark, contents, block_size):
    rows = [
        (basket, member) for basket, members in contents.items() for member in members
    ]
    return Baskets.of(
        create_literal_df(spark, rows, "basket int, member int"), block_size
    )


@pytest.mark.parametrize("block_size", [4, 100])
def test_pair_counts_match_brute_force(spark, block_size):
    expected = Counter(
        pair
        for members in BASKET_CONTENTS.values()
        for pair in combinations(sorted(members), 2)
        if pair[0] != pair[1]
    )
    pairs_df = make_baskets(spark, BASKET_CONTENTS, block_size).pairs()
    assert_same_rows(
        pairs_df.groupBy("left", "right").agg(F.sum("copies")),
        [(*pair, count) for pair, count in expected.items()],
    )


@pytest.mark.parametrize(
    ("block_size", "min_baskets"), [(1, 3), (4, 1), (4, 5), (100, 3)]
)
def test_frequent_pairs_include_each_matching_basket_exactly_once(
    spark, block_size, min_baskets
):
    all_rows = {
        (basket, *pair)
        for basket, members in BASKET_CONTENTS.items()
        for pair in combinations(sorted(set(members)), 2)
    }
    pair_counts = Counter(row[1:] for row in all_rows)
    required_rows = {row for row in all_rows if pair_counts[row[1:]] >= min_baskets}

    frequent_pairs = (
        make_baskets(spark, BASKET_CONTENTS, block_size)
        .stored_as_sets()
        .frequent_pairs(min_baskets)
    )
    actual_rows = collect_tuples(frequent_pairs.rows)

    assert len(actual_rows) == len(set(actual_rows))
    assert required_rows and required_rows <= set(actual_rows) <= all_rows
    assert_same_rows(
        frequent_pairs.counts,
        {(*row[1:], pair_counts[row[1:]]) for row in required_rows},
    )


def test_large_baskets_are_not_exploded_into_all_pairs(spark):
    contents = {0: range(3000), 1: range(3000), 2: [7, 8]}
    frequent_pairs = (
        make_baskets(spark, contents, 16).stored_as_sets().frequent_pairs(3)
    )
    assert_same_rows(frequent_pairs.rows, [(0, 7, 8), (1, 7, 8), (2, 7, 8)])


def test_small_and_large_baskets_can_be_filtered_by_id(spark):
    contents = {0: [1], 1: [1, 1], 2: [1, 2, 2, 3], 3: [1, 2, 3]}
    basket_ids_df = create_literal_df(spark, [(1,), (2,), (9,)], "id int")
    basket_sets = make_baskets(spark, contents, 2).among(basket_ids_df).stored_as_sets()
    assert_same_rows(basket_sets.ids(), [(1,), (2,)])
    assert_same_rows(basket_sets.members(), [(1, 1), (2, 1), (2, 2), (2, 3)])
