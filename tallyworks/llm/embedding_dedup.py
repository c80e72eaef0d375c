"""Near-duplicate embedding detection using a random projection forest and connected components.

Identical vectors are deduplicated first. Trees are searched sequentially, so only one tree's
shuffle data is on disk at a time. Links are verified and counted within each leaf, without
materializing an edge list. Each vector tracks the leaves in which it gained a link, so that no
pair is counted twice.

No tree can split a dense cluster. However, vectors within half the threshold angle of a common
centre are all linked to each other, so links in such a core are counted without pairwise comparison.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm import tiles
from tallyworks.llm.arrays import Ragged
from tallyworks.llm.projection_forest import (
    Forest,
    to_scaled_matrix,
    iter_leaves,
    build_forest,
)
from tallyworks.llm.runtime import shuffle_cleanup, configure_session
from tallyworks.operators.components import connected_components
from tallyworks.sources.literal import create_literal_df
from tallyworks.sources.scratch import materialize, release

_COSINE_TOLERANCE = 1e-9
_BATCH_ROWS = 256

# Per node and leaf: the new link count, the spill bitmask, and the root of the local component.
_SEARCH_RESULT_SCHEMA = "node binary, links long, leaf long, spills long, root binary"
_PART_COUNTS_SCHEMA = "cell long, core long, loose_parts long, settled_parts long"


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    leaf_size: int = 128,
) -> DataFrame:
    """Compute `n_links`, `component_id` and `kept` for each (`vec_id`, `embedding`) row.

    Rows are linked if their double-precision cosine similarity is at least `threshold`. There are
    no false positives, and a pair at the threshold is found with a probability of about `recall`.
    `n_links` counts the other directly linked rows, and `component_id` is the minimum id in the
    row's connected component, including its own. `kept` is true if that id equals `vec_id`.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked.
    Neither are vectors of different lengths. Duplicate rows are linked to each other.
    `component_id` is null only if every id in the component is null.
    """
    if not (0 < threshold < 1 and 0 < recall < 1 and leaf_size > 0):
        raise ValueError(
            "threshold and recall must lie between 0 and 1, and leaf_size be positive"
        )
    configure_session(embeddings.sparkSession)
    keyed_embeddings = embeddings.select(
        "vec_id",
        _vector_fingerprint(F.col("embedding")).alias("node"),
        F.col("embedding").alias("vector"),
    )
    vectors = (
        keyed_embeddings.groupBy("node")
        .agg(
            F.first("vector").alias("vector"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
        .filter(F.col("node").isNotNull())
    )
    with shuffle_cleanup(embeddings.sparkSession):
        vectors = materialize(vectors, "vectors")
        forest = build_forest(vectors, threshold, recall, leaf_size)
        core_links, part_counts = _resolve_clusters(vectors, forest, threshold)
        search_results = [materialize(core_links, "links")]
        for tree in forest.trees:
            vectors_with_leaves = _with_visited_leaves(
                vectors, reduce(DataFrame.union, search_results)
            )
            links = _search_tree(
                forest.branches(vectors_with_leaves, [tree]),
                part_counts,
                threshold,
                leaf_size,
            )
            search_results.append(materialize(links, "links"))
    all_links = reduce(DataFrame.union, search_results)
    components = connected_components(all_links.select("node", "root"))

    nodes = (
        vectors.join(
            all_links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(components, "node", "left")
        .select(
            "node",
            "first_id",
            (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component"),
        )
    )
    nodes = materialize(nodes, "nodes")
    release(vectors, components, *search_results)
    component_ids = nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labelled_nodes = nodes.join(materialize(component_ids, "components"), "component")

    # Give rows with invalid vectors a salted join key that matches nothing, to avoid null-key skew.
    join_key = F.coalesce("node", F.unhex(F.hex(F.xxhash64("vec_id"))))
    component_id = F.coalesce("component_id", "vec_id")
    return (
        keyed_embeddings.select("vec_id", join_key.alias("node"))
        .join(labelled_nodes, "node", "left")
        .select(
            "vec_id",
            F.zeroifnull("n_links").alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        )
    )


def _vector_fingerprint(vector: Column) -> Column:
    """Return a 128-bit hash of a finite, non-zero vector, or null for any other vector."""
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    digest = F.format_string(
        "%016x%016x", F.xxhash64(vector), F.xxhash64(F.lit(1), vector)
    )
    return F.when(
        is_finite & F.exists(vector, lambda value: value != 0), F.unhex(digest)
    )


def _resolve_clusters(
    vectors: DataFrame, forest: Forest, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return link counts within cores (each treated as a leaf) and partition counts per cluster."""
    if forest.clusters is None:
        spark = vectors.sparkSession
        return create_literal_df(spark, [], _SEARCH_RESULT_SCHEMA), create_literal_df(
            spark, [], _PART_COUNTS_SCHEMA
        )
    branches = forest.branches(vectors.select("node", "vector", "copies"), forest.trees)
    members = branches.drop("size").join(forest.clusters, "cell")
    cores = _assign_cores(members, threshold)
    core_totals = cores.groupBy("core").agg(
        F.sum("copies").alias("total"), F.min("node").alias("root")
    )
    links = cores.join(materialize(core_totals, "totals"), "core").select(
        "node",
        (F.col("total") - F.col("copies")).alias("links"),
        F.col("core").alias("leaf"),
        F.lit(0).cast("long").alias("spills"),
        "root",
    )

    largest_core = F.max(F.when(F.col("core").isNotNull(), F.struct("count", "core")))
    core_size = F.zeroifnull(largest_core["count"])
    part_counts = (
        members.join(cores, "node", "left")
        .groupBy("cell", "core")
        .count()
        .groupBy("cell")
        .agg(
            largest_core["core"].alias("core"),
            F.ceil((F.sum("count") - core_size) / forest.branch_size).alias(
                "loose_parts"
            ),
            F.ceil(core_size / forest.branch_size).alias("settled_parts"),
        )
    )
    return links, materialize(part_counts, "parts")


def _assign_cores(members: DataFrame, threshold: float) -> DataFrame:
    """Assign a `core` to each vector near a cluster centre, retaining its `copies` count.

    The centre is a random member. A vector near several centres is assigned to the largest cluster.
    """
    centres = members.groupBy("cell").agg(
        F.min_by("vector", F.xxhash64("cell", "node")).alias("centre")
    )
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + _COSINE_TOLERANCE
    cores = (
        members.join(materialize(centres, "centres"), "cell")
        .filter(
            F.arrow_udf(_cosine_similarities, "double")("vector", "centre")
            >= half_angle_cosine
        )
        .groupBy("node", "copies")
        .agg(F.xxhash64(F.max(F.struct("size", "cell"))).alias("core"))
    )
    return materialize(cores, "cores")


def _with_visited_leaves(vectors: DataFrame, links: DataFrame) -> DataFrame:
    """Add `met`, the leaves in which each vector has already gained a link, or null if none."""
    visited_leaves = links.groupBy("node").agg(
        F.collect_set(F.struct("leaf", "spills")).alias("met")
    )
    return vectors.select("node", "vector", "copies").join(
        visited_leaves, "node", "left"
    )


def _search_tree(
    branches: DataFrame, part_counts: DataFrame, threshold: float, leaf_size: int
) -> DataFrame:
    """Find the new links in one tree. Each branch is a single tile, unless it is a cluster."""
    members = branches.join(part_counts, "cell", "left").withColumns(
        {
            "bucket": F.col("cell"),
            "clustered": F.col("loose_parts").isNotNull(),
            "settled": F.coalesce(
                F.array_contains("met.leaf", F.col("core")), F.lit(False)
            ),
            "loose_parts": F.coalesce("loose_parts", F.lit(1)),
            "settled_parts": F.zeroifnull("settled_parts"),
        }
    )
    return (
        tiles.replicate_to_tiles(
            members, [*branches.drop("size").columns, "bucket", "clustered"]
        )
        .groupBy(*tiles.TILE_KEYS)
        .applyInArrow(
            lambda tile: _search_tile(tile, threshold, leaf_size), _SEARCH_RESULT_SCHEMA
        )
    )


def _search_tile(tile: pa.Table, threshold: float, leaf_size: int) -> pa.Table:
    matrix = to_scaled_matrix(tile["vector"])
    all_rows = np.arange(len(tile))
    copies = tile["copies"].to_numpy()
    ranks = (
        all_rows
        if tile["low_part"][0] == tile["high_part"][0]
        else tile["part"].to_numpy()
    )
    flat_visits = pc.list_flatten(tile["met"].combine_chunks())
    visited_leaves = Ragged.of_lengths(
        np.column_stack([flat_visits.field("leaf"), flat_visits.field("spills")]),
        pc.list_value_length(tile["met"]).fill_null(0).to_numpy(),
    )
    if tile["clustered"][0].as_py():
        leaves = [(tile["cell"][0].as_py(), all_rows, tile["spills"].to_numpy())]
    else:
        leaves = iter_leaves(tile, matrix, leaf_size)

    results = [np.zeros((5, 0), np.int64)]
    for leaf, rows, spills in leaves:
        link_counts = np.zeros(len(rows), np.int64)
        roots = np.arange(len(rows))
        for left, right in _iter_similar_pairs(
            matrix[rows], ranks[rows], spills, threshold
        ):
            left, right = _filter_unseen_pairs(left, right, visited_leaves.take(rows))
            np.add.at(
                link_counts,
                np.append(left, right),
                copies[rows][np.append(right, left)],
            )
            roots = tiles.find_component_roots(len(rows), roots[left], roots[right])[
                roots
            ]
        if link_counts.any():
            columns = [rows, link_counts, np.full(len(rows), leaf), spills, rows[roots]]
            results.append(np.array(columns)[:, link_counts > 0])
    rows, link_counts, leaf, spills, roots = np.hstack(results)
    node = tile["node"].take(rows)
    root = tile["node"].take(roots)
    return pa.table(
        {
            "node": node,
            "links": link_counts,
            "leaf": leaf,
            "spills": spills,
            "root": root,
        }
    )


def _iter_similar_pairs(
    matrix: np.ndarray, ranks: np.ndarray, spills: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of a leaf's similar pairs that have increasing ranks and share no spill bit."""
    norms = np.linalg.norm(matrix, axis=1)
    left_candidates = np.flatnonzero(ranks < ranks.max())
    for offset in range(0, len(left_candidates), _BATCH_ROWS):
        batch_rows = left_candidates[offset : offset + _BATCH_ROWS]
        is_similar = (
            matrix[batch_rows] @ matrix.T / np.outer(norms[batch_rows], norms)
            >= threshold
        )
        left, right = np.divmod(np.flatnonzero(is_similar), len(matrix))
        left = batch_rows[left]
        is_canonical = (ranks[left] < ranks[right]) & (
            (spills[left] & spills[right]) == 0
        )
        if is_canonical.any():
            yield left[is_canonical], right[is_canonical]


def _filter_unseen_pairs(
    left: np.ndarray, right: np.ndarray, visited_leaves: Ragged
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs already counted in an earlier leaf, checking the largest leaves first."""
    (leaf_ids, spills), row_indices = visited_leaves.values.T, visited_leaves.owners
    unique_leaves, leaf_sizes = np.unique(leaf_ids, return_counts=True)
    for index in np.argsort(-leaf_sizes):
        if leaf_sizes[index] < 2 or not len(left):
            break
        leaf_mask = leaf_ids == unique_leaves[index]
        in_leaf = np.zeros(len(visited_leaves), bool)
        spill_bits = np.zeros(len(visited_leaves), np.int64)
        in_leaf[row_indices[leaf_mask]], spill_bits[row_indices[leaf_mask]] = (
            True,
            spills[leaf_mask],
        )
        already_counted = (
            in_leaf[left]
            & in_leaf[right]
            & ((spill_bits[left] & spill_bits[right]) == 0)
        )
        left = left[~already_counted]
        right = right[~already_counted]
    return left, right


def _cosine_similarities(vectors: pa.Array, others: pa.Array) -> pa.Array:
    lengths = pc.list_value_length(vectors).to_numpy()
    similarities = np.zeros(len(vectors))
    for length in np.unique(lengths):
        a, b = (
            to_scaled_matrix(side.filter(lengths == length))
            for side in (vectors, others)
        )
        norms = np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1)
        similarities[lengths == length] = np.einsum("ij,ij->i", a, b) / norms
    return pa.array(similarities)
