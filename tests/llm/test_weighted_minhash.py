"""Test near-duplicate detection against exact all-pairs weighted Jaccard similarity."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyworks.llm import tiles
from tallyworks.llm.arrays import splitmix64
from tallyworks.llm.weighted_minhash import (
    SMOOTHING,
    drop_near_duplicates,
    find_near_duplicate_classes,
    weighted_minhash_signature,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    random_words,
    read_sample_rows,
)
from tests.support import assert_same_rows, collect_tuples


def reference_classes(texts, smoothing):
    """Compute each text's class ID (the index of the class's first member) by brute force."""

    def count_shingles(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        return Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        )

    counts = {text: count_shingles(text) for text in texts}
    doc_freq = Counter(
        shingle for doc_counts in counts.values() for shingle in doc_counts
    )
    pseudocount = 1 + smoothing * len(counts)
    idf = {
        s: 1 + math.log((pseudocount + len(counts)) / (pseudocount + n))
        for s, n in doc_freq.items()
    }
    weights = {
        text: {s: (1 + math.log(n)) * idf[s] for s, n in doc_counts.items()}
        for text, doc_counts in counts.items()
    }
    totals = {text: sum(doc_weights.values()) for text, doc_weights in weights.items()}
    edges = [(i, texts.index(text)) for i, text in enumerate(texts)]
    for a, b in combinations(counts, 2):
        shared_shingles = counts[a].keys() & counts[b].keys()
        overlap = sum(min(weights[a][s], weights[b][s]) for s in shared_shingles)
        if shared_shingles and overlap / (totals[a] + totals[b] - overlap) >= 0.8:
            edges.append((texts.index(a), texts.index(b)))
    return tiles.find_component_roots(len(texts), *np.array(edges).T).tolist()


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for word in random_words(rng, num_edits):
        words[rng.randrange(len(words))] = word
    return words


@pytest.mark.parametrize("smoothing", [0, SMOOTHING])
def test_classes_match_brute_force_reference(large, data_root, smoothing):
    rng = random.Random(15)
    texts = [
        row["text"] for row in read_sample_rows(data_root / "sf0.001", "documents")
    ]
    for size in (2, 3, 5, 20, 120):
        original = random_words(rng, 250)
        texts += [
            " ".join(apply_random_edits(rng, original, rng.randrange(5)))
            for _ in range(size)
        ]
    revision = random_words(rng, 200)
    for _ in range(25):
        revision = apply_random_edits(rng, revision, 1)
        texts.append(" ".join(revision))
    boilerplate = random_text(rng, 150)
    texts += [f"{boilerplate} {random_text(rng, 15)}" for _ in range(60)]
    texts += [texts[0]] * 200 + ["Short one", "short, ONE!", "short two"]
    texts += ["go " * repeats for repeats in (8, 50, 55, 99, 999)]

    class_ids = reference_classes(texts, smoothing)
    expected = [
        (n, class_id, class_ids.count(class_id), n == class_id)
        for n, class_id in enumerate(class_ids)
    ]
    docs_df = make_documents(large, enumerate(texts))
    assert_same_rows(
        find_near_duplicate_classes(docs_df, tile_entries=2048, smoothing=smoothing),
        expected,
    )


def test_text_with_many_near_duplicates_forms_one_class(spark):
    """Each variant shares 92 of 112 shingles with the original: 0.82, or 0.785 with unsmoothed IDF."""
    original = [f"word{i}" for i in range(106)]
    variants = [
        [
            f"copy{n}at{i}" if i in (10 + n, 60 + n) else word
            for i, word in enumerate(original)
        ]
        for n in range(40)
    ]
    texts = [
        *map(" ".join, [original, *variants]),
        *[f"other text {n}" for n in range(4000)],
    ]
    classes_df = find_near_duplicate_classes(make_documents(spark, enumerate(texts)))
    assert_same_rows(
        classes_df.where("class_size > 1"), [(n, 0, 41, n == 0) for n in range(41)]
    )


@pytest.fixture
def unsettled(monkeypatch):
    """Record, for each run, how many members had to be compared with their entire bucket."""
    counts, original_fn = [], tiles.deal_into_tiles

    def record_unsettled_count(members, capacity):
        counts.append(members.where("NOT settled").count())
        return original_fn(members, capacity)

    monkeypatch.setattr(tiles, "deal_into_tiles", record_unsettled_count)
    return counts


def test_texts_sharing_only_a_template_skip_pairwise_comparison(spark, unsettled):
    rng = random.Random(19)
    template = random_text(rng, 300)
    texts = [f"{template} own{n} {random_text(rng, 10)}" for n in range(150)]
    classes_df = find_near_duplicate_classes(make_documents(spark, enumerate(texts)))
    assert_same_rows(classes_df, [(n, n, 1, True) for n in range(150)])
    assert unsettled == [0]


def test_variants_just_below_threshold_skip_pairwise_comparison(spark, unsettled):
    original = [f"word{i}" for i in range(200)]
    variants = [
        [
            f"copy{n}at{i}" if i in edit_positions else word
            for i, word in enumerate(original)
        ]
        for n, edit_positions in enumerate([(0,), (50, 150)] * 60)
    ]
    texts = list(map(" ".join, [original, *variants]))
    classes_df = find_near_duplicate_classes(make_documents(spark, enumerate(texts)))
    class_ids = [0, *[0 if n % 2 else n for n in range(1, len(texts))]]
    assert_same_rows(classes_df.select("doc_id", "class_id"), enumerate(class_ids))
    assert unsettled == [0]


def test_texts_dissimilar_to_pivot_still_match_lower_weight_texts(spark):
    """The variants match only the excerpt, which has a lower total weight than the pivot."""
    words = [f"word{i}" for i in range(360)]
    variants = [[*words[:330], *[f"new{n}at{i}" for i in range(30)]] for n in range(3)]
    texts = list(
        map(" ".join, [words, [*words, "more"], [*words[:330], "cut"], *variants])
    )
    assert reference_classes(texts, SMOOTHING) == [0] * 6
    assert reference_classes([*texts[:2], *texts[3:]], SMOOTHING) == [0, 0, 2, 3, 4]
    classes_df = find_near_duplicate_classes(make_documents(spark, enumerate(texts)))
    assert_same_rows(classes_df, [(n, 0, 6, n == 0) for n in range(6)])


def test_variants_connected_by_other_bands_skip_pairwise_comparison(spark, unsettled):
    """All variants match the original, many do not match each other, and no edit is unique to one."""
    original = [f"word{i}" for i in range(200)]
    variants = [
        [f"edit{i}" if i in edit_positions else word for i, word in enumerate(original)]
        + [f"own{n}"]
        for n, edit_positions in enumerate(combinations(range(10, 190, 10), 2))
    ]
    texts = list(map(" ".join, [original, *variants]))
    classes_df = find_near_duplicate_classes(make_documents(spark, enumerate(texts)))
    assert_same_rows(
        classes_df, [(n, 0, len(texts), n == 0) for n in range(len(texts))]
    )
    assert unsettled == [0]


def test_distinct_texts_sharing_a_repeated_line_are_not_merged(spark):
    rng = random.Random(18)
    texts = [random_text(rng, 60) + " Buy now." * 2000 for _ in range(5)]
    classes_df = find_near_duplicate_classes(make_documents(spark, enumerate(texts)))
    assert_same_rows(classes_df, [(n, n, 1, True) for n in range(5)])


def test_keeps_one_full_row_per_class_with_null_or_duplicate_ids(large):
    long_text = random_text(random.Random(16), 60_000)
    expected_rows = [
        (1, None),
        *enumerate(EDGE_CASE_TEXTS[2:], 10),
        (3, "twice"),
        (3, "same id"),
        (None, "no id"),
        (5, long_text),
    ]
    duplicate_rows = [
        (2, ""),
        (3, "twice"),
        (None, "twice"),
        (None, "no id"),
        (6, f"{long_text} and more"),
    ]
    docs_df = make_documents(large, [*duplicate_rows, *expected_rows])

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df, make_documents(large, expected_rows))


def test_handles_empty_table_and_texts_without_words(spark):
    assert collect_tuples(find_near_duplicate_classes(make_documents(spark, []))) == []
    classes_df = find_near_duplicate_classes(
        make_documents(spark, [(2, None), (1, ""), (None, ""), (None, "?")])
    )
    assert_same_rows(
        classes_df,
        [(1, 1, 3, True), (2, 1, 3, False), (None, 1, 3, False), (None, None, 1, True)],
    )


def test_signature_match_rate_approximates_weighted_jaccard():
    shingles = splitmix64(np.arange(300))
    weights_a, weights_b = np.random.default_rng(17).uniform(0.2, 30, (2, 300))
    similarity = np.minimum(weights_a, weights_b)[50:].sum() / (
        weights_a[:50].sum() + np.maximum(weights_a, weights_b)[50:].sum()
    )
    matches = weighted_minhash_signature(
        shingles, weights_a, 8000
    ) == weighted_minhash_signature(shingles[50:], weights_b[50:], 8000)
    assert matches.mean() == pytest.approx(similarity, abs=0.02)


def test_tiles_cover_each_pair_once_unless_both_members_are_settled(spark):
    members_df = spark.range(400).select(
        F.lit(1).alias("bucket"),
        F.col("id").alias("node"),
        (F.col("id") >= 30).alias("settled"),
        F.lit(1).alias("load"),
    )
    tiled_pdf = tiles.deal_into_tiles(members_df, capacity=20).toArrow().to_pandas()
    pair_counts = Counter()
    for _, tile in tiled_pdf.groupby(list(tiles.TILE_KEYS)):
        assert len(tile) < 70
        left, right, pair_mask = tiles.split_tile(pa.table(tile))
        nodes = tile["node"].to_numpy()
        pair_counts.update(
            frozenset((nodes[left[a]], nodes[right[b]]))
            for a, b in np.argwhere(pair_mask)
        )
    assert pair_counts == Counter(
        frozenset(pair) for pair in combinations(range(400), 2) if pair[0] < 30
    )
