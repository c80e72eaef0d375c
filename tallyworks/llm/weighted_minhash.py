"""Near-duplicate text detection using weighted MinHash LSH over TF-IDF shingles.

Improved consistent weighted sampling (Ioffe, 2010) produces samples that collide for two texts with
probability equal to their weighted Jaccard similarity. Texts that match on a full band of samples
share an LSH bucket, and get an edge if their exact similarity meets the threshold. TF-IDF
downweights boilerplate, so a shared header or licence does not make texts duplicates.

The resulting classes match an all-pairs comparison within each bucket, but two linear-time pruning
steps remove most comparisons. Each bucket's pivot is the text with the lowest fraction of weight in
unique shingles. Members connected to the pivot through pivot edges from any band need not be
compared with each other. A member whose shared weight is too low to match the pivot cannot match
any higher-weight text either. Only the remaining members are compared with the full bucket, in
tiles.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm import tiles
from tallyworks.llm.arrays import Ragged, splitmix64, seeded_uniforms
from tallyworks.llm.runtime import shuffle_cleanup, text_or_empty
from tallyworks.llm.shingle_vectors import fingerprint, build_shingle_vectors
from tallyworks.operators.components import connected_components
from tallyworks.sources.scratch import materialize, materialize_if_any, release

# Two texts with similarity 0.8 collide in at least one band with probability 0.9996.
BANDS, BAND_SAMPLES = 20, 5

# Fraction of the corpus size added to every document frequency. Without it, each additional
# near-duplicate would lower the IDF of the shared shingles, and large clusters would fragment.
SMOOTHING = 0.01

_BATCH_ENTRIES = 128
_TEXTS_PER_TILE = 512
_SIMILARITY_TOLERANCE = 1e-12
_WEIGHT_TOLERANCE = 1e-9


def find_near_duplicate_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    tile_entries: int = 1 << 18,
    smoothing: float = SMOOTHING,
) -> DataFrame:
    """Return `class_id`, `class_size` and a `kept` flag for each (`doc_id`, `text`) row.

    A class is a connected component of the similarity graph, identified by its minimum `doc_id`.
    Identical texts always share a class and count once towards document frequencies. Null text is
    treated as empty, and a text with no words matches only its exact duplicates. Duplicate rows get
    the same result. A row with a null id is `kept` only if every id in its class is null.

    `tile_entries` limits the shingles on each side of a tile and does not affect the result.
    Shingles that occur in less than a `smoothing` fraction of the texts get similar weights; use 0
    for unsmoothed IDF.
    """
    fingerprints = _fingerprint_documents(docs)
    classes = _assign_classes(
        docs, fingerprints, threshold, shingle_size, tile_entries, smoothing
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("class_id")) & (
        F.col("node") == F.col("kept_node")
    )
    return fingerprints.join(classes, "node").select(
        "doc_id", "class_id", "class_size", is_kept.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    tile_entries: int = 1 << 18,
    smoothing: float = SMOOTHING,
) -> DataFrame:
    """Return exactly one unmodified `kept` row per class. See `find_near_duplicate_classes`."""
    classes = _assign_classes(
        docs,
        _fingerprint_documents(docs),
        threshold,
        shingle_size,
        tile_entries,
        smoothing,
    )
    canonical_keys = classes.filter(F.col("node") == F.col("kept_node")).select(
        F.struct(F.col("class_id").alias("doc_id"), "node").alias("key")
    )
    join_key = F.struct("doc_id", fingerprint("text").alias("node"))
    keyed_docs = docs.select(join_key.alias("key"), F.struct("*").alias("row"))
    return (
        keyed_docs.join(canonical_keys, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def weighted_minhash_signature(
    shingles: np.ndarray, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Draw `num_samples` consistent samples, each a hash of a shingle and its quantised weight.

    Random draws are seeded by the shingle hash, so they are identical across tasks.
    """
    min_scores = np.full(num_samples, np.inf, np.float32)
    signature = np.zeros(num_samples, np.uint64)
    log_weights = np.log(weights).astype(np.float32)
    sample_idx = np.arange(num_samples)
    for start in range(0, len(shingles), _BATCH_ENTRIES):
        batch = shingles[start : start + _BATCH_ENTRIES]
        u1, u2, u3, u4, shift = (
            seeded_uniforms(batch, 5 * num_samples)
            .reshape(-1, 5, num_samples)
            .swapaxes(0, 1)
        )
        stride, scale = -np.log(u1 * u2), -np.log(u3 * u4)
        quantised = np.floor(
            log_weights[start : start + _BATCH_ENTRIES, None] / stride + shift
        )
        scores = np.log(scale) - stride * (quantised - shift + 1)
        min_idx = scores.argmin(axis=0)
        is_new_min = scores[min_idx, sample_idx] < min_scores
        min_scores[is_new_min] = scores[min_idx, sample_idx][is_new_min]
        signature[is_new_min] = (
            batch[min_idx] ^ splitmix64(quantised[min_idx, sample_idx].astype(np.int64))
        )[is_new_min]
    return signature


def weighted_jaccard(
    shingles: Ragged, weights: Ragged, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact weighted Jaccard similarity matrix between rows `left` and `right`."""
    vocabulary, inverse = np.unique(shingles.values, return_inverse=True)
    shingle_ids = shingles.with_values(inverse)
    right_ids = shingle_ids.take(right).values
    other_weights = weights.take(right)
    dense = np.zeros(len(vocabulary))
    intersection = np.zeros((len(left), len(right)))
    for index, row in enumerate(left):
        dense[shingle_ids[row]] = weights[row]
        min_weights = np.minimum(dense[right_ids], other_weights.values)
        intersection[index] = other_weights.with_values(min_weights).sums()
        dense[shingle_ids[row]] = 0
    totals = weights.sums()
    return intersection / (totals[left, None] + totals[right] - intersection)


def _fingerprint_documents(docs: DataFrame) -> DataFrame:
    num_bytes = F.octet_length(text_or_empty("text"))
    fingerprints = docs.select(
        "doc_id", fingerprint("text").alias("node"), num_bytes.alias("bytes")
    )
    return materialize(fingerprints, "fingerprints")


def _assign_classes(
    docs: DataFrame,
    fingerprints: DataFrame,
    threshold: float,
    shingle_size: int,
    tile_entries: int,
    smoothing: float,
) -> DataFrame:
    """Return `class_id`, `class_size` and `kept_node` for each distinct text (`node`)."""
    if not 0 < threshold <= 1 or shingle_size < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle_words positive"
        )
    if smoothing < 0:
        raise ValueError("smoothing must not be negative")
    texts = fingerprints.groupBy("node", "bytes").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    num_texts, total_bytes = texts.agg(
        F.count("*"), F.zeroifnull(F.sum("bytes"))
    ).first()
    min_similarity = threshold - _SIMILARITY_TOLERANCE
    with shuffle_cleanup(docs.sparkSession):
        vectors = build_shingle_vectors(
            docs, num_texts, total_bytes, shingle_size, min_similarity, smoothing
        )
        vectors = materialize(vectors, "vectors")
    components = _find_components(vectors, min_similarity, tile_entries)
    release(vectors)

    texts = texts.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    texts = materialize(texts, "texts")
    release(components)
    canonical_doc = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "node"))
    classes = texts.groupBy("component").agg(
        canonical_doc["doc_id"].alias("class_id"),
        F.sum("copies").alias("class_size"),
        canonical_doc["node"].alias("kept_node"),
    )
    return texts.select("node", "component").join(
        materialize(classes, "classes"), "component"
    )


def _compute_lsh_buckets(shingles: pa.Array, weights: pa.Array) -> pa.Array:
    shingles, weights = _decode_vectors(shingles, weights)
    signatures = np.zeros((len(shingles), BANDS * BAND_SAMPLES), np.uint64)
    for row in range(len(shingles)):
        signatures[row] = weighted_minhash_signature(
            shingles[row], weights[row], signatures.shape[1]
        )
    salted_hashes = splitmix64(
        signatures + np.arange(signatures.shape[1], dtype=np.uint64)
    )
    band_hashes = salted_hashes.reshape(-1, BAND_SAMPLES).sum(axis=1).view(np.int64)
    return pa.ListArray.from_arrays(np.arange(len(signatures) + 1) * BANDS, band_hashes)


def _find_components(
    vectors: DataFrame, min_similarity: float, tile_entries: int
) -> DataFrame:
    """Return the `component` of each `node` that matches another node in one of its buckets."""
    members = _bucket_members(vectors, min_similarity)
    node_vectors = vectors.select("node", "shingles", "weights")
    pivot_components = connected_components(
        _find_pivot_edges(members, node_vectors, min_similarity)
    )

    load = F.greatest("entries", F.lit(tile_entries // _TEXTS_PER_TILE))
    flagged_members = _mark_settled_members(
        members.filter(F.col("size") > 2), pivot_components
    )
    tile_edges = (
        tiles.deal_into_tiles(
            flagged_members.withColumn("load", load).drop("entries"), tile_entries
        )
        .join(node_vectors, "node")
        .groupBy(*tiles.TILE_KEYS)
        .applyInArrow(
            lambda tile: _find_tile_edges(tile, min_similarity),
            "node binary, component binary",
        )
    )
    extra_edges = materialize_if_any(tile_edges, "links")
    release(members, flagged_members)
    if extra_edges is None:
        return pivot_components
    components = connected_components(pivot_components.union(extra_edges))
    release(pivot_components, extra_edges)
    return components


def _bucket_members(vectors: DataFrame, min_similarity: float) -> DataFrame:
    """Return one row per `bucket` and non-pivot `node`, with the bucket's `pivot` and `size`.

    `heavy` flags nodes whose weight is at least the pivot's. `distant` flags nodes that cannot
    reach `min_similarity` with any heavy text, even one containing all their non-unique shingles.
    """
    buckets = F.arrow_udf(_compute_lsh_buckets, "array<long>")("shingles", "weights")
    bands = vectors.select("node", "weight", "own", "entries", buckets.alias("bucket"))
    bands = materialize(bands, "bands")
    members = bands.withColumn("bucket", F.explode("bucket"))
    weight = F.col("weight")
    unique_weight = F.col("own")
    pivot = F.min(
        F.struct((unique_weight / weight).alias("own_share"), "weight", "node")
    )
    pivots = members.groupBy("bucket").agg(
        pivot.alias("pivot"), F.count("*").alias("size")
    )
    pivots = materialize(pivots.filter(F.col("size") > 1), "pivots")

    pivot_weight = F.col("pivot.weight") * (1 - _WEIGHT_TOLERANCE)
    members = (
        members.join(pivots, "bucket")
        .filter(F.col("node") != F.col("pivot.node"))
        .select(
            "bucket",
            "size",
            "node",
            "entries",
            F.col("pivot.node").alias("pivot"),
            (weight >= pivot_weight).alias("heavy"),
            (
                (weight - unique_weight) / (pivot_weight + unique_weight)
                < min_similarity
            ).alias("distant"),
        )
    )
    members = materialize(members, "members")
    release(bands, pivots)
    return members


def _find_pivot_edges(
    members: DataFrame, node_vectors: DataFrame, min_similarity: float
) -> DataFrame:
    similarity_udf = F.arrow_udf(_pair_similarities, "double")
    return (
        members.filter(~F.col("distant"))
        .select("node", "pivot")
        .distinct()
        .join(node_vectors, "node")
        .join(node_vectors.toDF("pivot", "pivot_shingles", "pivot_weights"), "pivot")
        .filter(
            similarity_udf("shingles", "weights", "pivot_shingles", "pivot_weights")
            >= min_similarity
        )
        .select("node", "pivot")
    )


def _mark_settled_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Flag as `settled` as many members as possible that need no comparison with each other.

    Each bucket uses the larger of two sets: all members connected to the pivot, or all `heavy`
    members that are either connected or `distant`.
    """
    is_connected = (F.col("component") == F.col("pivot_component")).eqNullSafe(True)
    flagged_members = (
        members.join(components, "node", "left")
        .join(components.toDF("pivot", "pivot_component"), "pivot", "left")
        .select(
            "bucket",
            "node",
            "entries",
            is_connected.alias("by_links"),
            (F.col("heavy") & (is_connected | F.col("distant"))).alias("by_weight"),
        )
    )
    flagged_members = materialize(flagged_members, "marked")
    strategies = flagged_members.groupBy("bucket").agg(
        (F.count_if("by_weight") > F.count_if("by_links")).alias("weigh")
    )
    is_settled = F.when(F.col("weigh"), F.col("by_weight")).otherwise(F.col("by_links"))
    strategies = materialize(strategies, "choices")
    result = flagged_members.join(strategies, "bucket").withColumn(
        "settled", is_settled
    )
    result = materialize(
        result.select("bucket", "node", "entries", "settled"), "settled"
    )
    release(flagged_members, strategies)
    return result


def _decode_vectors(shingles: pa.Array, weights: pa.Array) -> tuple[Ragged, Ragged]:
    return Ragged.from_arrow(shingles, np.uint64), Ragged.from_arrow(
        weights, np.float64
    )


def _pair_similarities(
    shingles: pa.Array,
    weights: pa.Array,
    other_shingles: pa.Array,
    other_weights: pa.Array,
) -> pa.Array:
    shingles, weights = _decode_vectors(shingles, weights)
    other_shingles, other_weights = _decode_vectors(other_shingles, other_weights)
    intersection = np.zeros(len(shingles))
    for row in range(len(shingles)):
        _, idx, other_idx = np.intersect1d(
            shingles[row], other_shingles[row], True, True
        )
        intersection[row] = np.minimum(
            weights[row][idx], other_weights[row][other_idx]
        ).sum()
    return pa.array(
        intersection / (weights.sums() + other_weights.sums() - intersection)
    )


def _find_tile_edges(tile: pa.Table, min_similarity: float) -> pa.Table:
    left, right, pair_mask = tiles.split_tile(tile)
    similarities = weighted_jaccard(
        *_decode_vectors(tile["shingles"], tile["weights"]), left, right
    )
    left_idx, right_idx = np.nonzero(pair_mask & (similarities >= min_similarity))
    roots = tiles.find_component_roots(len(tile), left[left_idx], right[right_idx])
    edges = pa.table({"node": tile["node"], "component": tile["node"].take(roots)})
    return edges.filter(roots != np.arange(len(tile)))
