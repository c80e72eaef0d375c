"""Tests for near-duplicate vector detection against a brute-force all-pairs reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tallyworks.llm.embedding_dedup import find_near_duplicate_vectors
from tallyworks.llm.projection_forest import iter_leaves
from tallyworks.llm.tiles import find_component_roots
from tallyworks.sources.literal import create_literal_df
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, collect_tuples


def make_embeddings(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "vec_id long, embedding array<double>")
    )


def make_vector_at_cosine(rng, vector, cosine):
    """Return a random unit vector with the given cosine similarity to `vector`."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= orthogonal @ unit * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


@pytest.mark.parametrize(
    "leaf_size", [4, 16], ids=["clusters in tiles", "clusters in one task"]
)
def test_neighbor_counts_and_components_match_brute_force(large, leaf_size):
    rng = np.random.default_rng(3)
    vectors = list(rng.normal(size=(500, 24)))
    vectors += [make_vector_at_cosine(rng, vectors[n], 0.9501) * 7 for n in range(100)]
    vectors += [make_vector_at_cosine(rng, vectors[n], 0.9499) for n in range(100, 200)]
    vectors += [make_vector_at_cosine(rng, vectors[200], 0.9995) for _ in range(300)]
    vectors += [make_vector_at_cosine(rng, vectors[200], 0.9501) for _ in range(40)]
    vectors += [make_vector_at_cosine(rng, vectors[201], 0.975) for _ in range(150)]
    vectors += [vectors[200]] * 100 + [vectors[0]] * 3
    for _ in range(30):
        vectors.append(make_vector_at_cosine(rng, vectors[-1], 0.96))

    unit_vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    components = find_component_roots(len(unit_vectors), *adjacency.nonzero())
    expected = [
        (n, adjacency[n].sum() - 1, root, root == n)
        for n, root in enumerate(components)
    ]
    embeddings_df = make_embeddings(
        large, enumerate(vector.tolist() for vector in vectors)
    )
    assert_same_rows(
        find_near_duplicate_vectors(embeddings_df, recall=0.99999, leaf_size=leaf_size),
        expected,
    )


@pytest.mark.parametrize("depth", [0, 60])
def test_each_pair_is_assigned_to_at_most_one_leaf_per_tree(depth):
    matrix = np.random.default_rng(5).normal(size=(600, 4))
    branch = pa.table({"cell": [7] * 600, "depth": [depth] * 600, "spills": [0] * 600})
    cooccurrence_counts, assignment_counts = np.zeros((2, 600, 600), int)
    for _, rows, spills in iter_leaves(branch, matrix, 16):
        cooccurrence_counts[np.ix_(rows, rows)] += 1
        assignment_counts[np.ix_(rows, rows)] += (spills[:, None] & spills) == 0
    assert np.triu(cooccurrence_counts, 1).max() > 1
    assert assignment_counts.max() == 1


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (None, [2.0, 2.0]),
        (22, [1.0, 1.0, 0.0]),
        *[(23, [1.0, -1.0])] * 2,
        (None, [-1.0, 0.0]),
    ]
    assert_same_rows(
        find_near_duplicate_vectors(make_embeddings(spark, rows)),
        [
            *[(vec_id, 0, vec_id, True) for vec_id in range(12)],
            (20, 2, 20, True),
            (21, 2, 20, False),
            (None, 2, 20, False),
            (22, 0, 22, True),
            *[(23, 1, 23, True)] * 2,
            (None, 0, None, True),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(find_near_duplicate_vectors(make_embeddings(spark, []))) == []


def test_rejects_threshold_above_one(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        find_near_duplicate_vectors(make_embeddings(spark, []), threshold=95)
