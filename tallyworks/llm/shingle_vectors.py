"""TF-IDF vectors over word shingles, with exact document frequencies.

Distinct texts are hash-partitioned into blocks of bounded size. Each block pre-aggregates its
shingle counts and shuffles them, packed by hash range, for the global sum, so even a shingle that
occurs in every text costs only one entry per block. Only frequencies above 1 are shuffled back to
the blocks, and in most corpora these are few.

Shingles that are unique to a text can never match another text, so they are merged into a single
entry holding their total weight. This leaves weighted Jaccard similarities unchanged.
"""

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.arrays import Ragged, iter_chunks, run_start_mask
from tallyworks.llm.runtime import configure_session, text_or_empty
from tallyworks.llm.words import Words, shingles

BLOCK_BYTES = 1 << 23

_COUNTS_SCHEMA = "block int, range int, shingles binary, counts binary"
_VECTOR_SCHEMA = "node binary, weight double, own double, entries int, shingles binary, weights binary"
_DEDUP_CACHE_SIZE = 1 << 18


def fingerprint(text: Column | str) -> Column:
    """Return a 128-bit hash of the text, treating null as an empty string."""
    return F.substring(F.unhex(F.sha2(text_or_empty(text), 256)), 1, 16)


def build_shingle_vectors(
    docs: DataFrame,
    num_texts: int,
    text_bytes: int,
    size: int,
    min_shared_ratio: float,
    smoothing: float,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Build a TF-IDF vector for each distinct `text` that shares enough weight with other texts.

    Texts with less than `min_shared_ratio` of their weight in shared shingles are dropped, since
    they cannot reach that similarity with any other text. `num_texts` and `text_bytes` are the
    count and total size of the distinct texts.

    A shingle is `size` lowercased words, or the whole text if it is shorter. Its weight is
    `1 + ln(term frequency)` times `1 + ln((k + num_texts) / (k + document frequency))`, where `k`
    is `1 + smoothing * num_texts`. Sublinear TF scaling keeps a heavily repeated line from
    outweighing the rest of its text.

    Returns the `fingerprint` as `node`, the total `weight`, the weight of the shingles unique to
    the text as `own`, and the number of `entries` in `shingles` (64-bit hashes) and `weights`
    (doubles).
    """
    spark = docs.sparkSession
    configure_session(spark)
    num_blocks = max(
        math.ceil(text_bytes / block_bytes), spark.sparkContext.defaultParallelism
    )
    word_hashes = (
        docs.select(text_or_empty("text").alias("text"))
        .mapInArrow(_hash_distinct_texts, "node binary, words binary")
        .withColumn("block", F.pmod(F.xxhash64("node"), num_blocks).cast("int"))
        .repartitionById(num_blocks, "block")
    )
    doc_freqs = (
        word_hashes.groupBy("block")
        .applyInArrow(
            lambda block: _count_block_shingles(block, size, num_blocks), _COUNTS_SCHEMA
        )
        .repartitionById(num_blocks, "range")
        .groupBy("range")
        .applyInArrow(_sum_shingle_counts, _COUNTS_SCHEMA)
        .repartitionById(num_blocks, "block")
    )
    return (
        word_hashes.groupBy("block")
        .cogroup(doc_freqs.groupBy("block"))
        .applyInArrow(
            lambda block, freqs: _build_weighted_vectors(
                block, freqs, size, num_texts, min_shared_ratio, smoothing
            ),
            _VECTOR_SCHEMA,
        )
    )


def _hash_distinct_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert each text to 32-bit word hashes, skipping duplicates the task has seen recently."""
    seen: set[bytes] = set()
    for batch in batches:
        for texts in iter_chunks(batch["text"]):
            if len(seen) > _DEDUP_CACHE_SIZE:
                seen.clear()
            data = Ragged.from_arrow(texts)
            digests = (
                hashlib.sha256(data[row]).digest()[:16] for row in range(len(data))
            )
            unseen = {
                digest: row for row, digest in enumerate(digests) if digest not in seen
            }
            if unseen:
                seen.update(unseen)
                hashes = Words.find(
                    pc.utf8_lower(texts.take(list(unseen.values())))
                ).hashes()
                hashes32 = hashes.with_values(hashes.values.astype(np.uint32))
                yield pa.record_batch(
                    {"node": list(unseen), "words": hashes32.to_arrow()}
                )


def _term_counts(block: pa.Table, size: int) -> tuple[pa.Array, Ragged, np.ndarray]:
    """Return a block's distinct nodes, each node's distinct shingles, and their term counts."""
    nodes = block["node"].unique()
    words = Ragged.from_arrow(
        block["words"].take(pc.index_in(nodes, block["node"])), np.uint32
    )
    pad_lengths = np.where(words.lengths > 0, np.maximum(size - words.lengths, 0), 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_lengths), 0)
    terms = shingles(Ragged.of_lengths(padded, words.lengths + pad_lengths), size)
    for row in range(len(terms)):
        terms[row].sort()
    is_first = run_start_mask(terms.values)
    is_first[terms.offsets[:-1][terms.lengths > 0]] = True
    return (
        nodes,
        terms.keep(is_first),
        np.diff(np.flatnonzero(is_first), append=len(is_first)),
    )


def _count_block_shingles(block: pa.Table, size: int, num_ranges: int) -> pa.Table:
    distinct, counts = np.unique(
        _term_counts(block, size)[1].values, return_counts=True
    )
    range_ids = ((distinct >> 32) * num_ranges >> 32).astype(np.int32)
    starts = np.flatnonzero(run_start_mask(range_ids))
    packed = Ragged(distinct, np.append(starts, len(distinct)))
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(packed)),
            "range": range_ids[starts],
            "shingles": packed.to_arrow(),
            "counts": packed.with_values(counts.astype(np.uint32)).to_arrow(),
        }
    )


def _sum_shingle_counts(reports: pa.Table) -> pa.Table:
    """Sum the partial counts and return, for each block, its shingles with a total above 1."""
    terms = Ragged.from_arrow(reports["shingles"], np.uint64)
    term_ids = pa.array(terms.values).dictionary_encode().indices.to_numpy()
    totals = np.bincount(
        term_ids, Ragged.from_arrow(reports["counts"], np.uint32).values
    )[term_ids]
    return pa.table(
        {
            "block": reports["block"],
            "range": reports["range"],
            "shingles": terms.keep(totals > 1).to_arrow(),
            "counts": terms.with_values(totals).keep(totals > 1).to_arrow(),
        }
    )


def _build_weighted_vectors(
    block: pa.Table,
    freqs: pa.Table,
    size: int,
    num_texts: int,
    min_shared_ratio: float,
    smoothing: float,
) -> pa.Table:
    nodes, terms, counts = _term_counts(block, size)
    shared_terms = Ragged.from_arrow(freqs["shingles"], np.uint64).values
    doc_freqs = np.append(Ragged.from_arrow(freqs["counts"], np.float64).values, 1)
    indices = (
        pc.index_in(terms.values, pa.array(shared_terms))
        .fill_null(len(shared_terms))
        .to_numpy()
    )
    pseudocount = 1 + smoothing * num_texts
    idf = 1 + np.log((pseudocount + num_texts) / (pseudocount + doc_freqs))
    weights = terms.with_values((1 + np.log(counts)) * idf[indices])

    is_shared = indices < len(shared_terms)
    unique_weight = weights.keep(~is_shared).sums()
    total = weights.sums()
    rows = np.flatnonzero(
        (total > 0) & (total - unique_weight >= min_shared_ratio * total)
    )
    terms = terms.keep(is_shared).take(rows)
    weights = weights.keep(is_shared).take(rows)
    has_unique = unique_weight[rows] > 0
    entry_counts = terms.lengths + has_unique

    def append_unique_entry(shared: Ragged, unique: np.ndarray) -> pa.Array:
        values = np.insert(
            shared.values, shared.offsets[1:][has_unique], unique[has_unique]
        )
        return Ragged.of_lengths(values, entry_counts).to_arrow()

    return pa.table(
        {
            "node": nodes.take(rows),
            "weight": total[rows],
            "own": unique_weight[rows],
            "entries": entry_counts.astype(np.int32),
            "shingles": append_unique_entry(
                terms, Ragged.from_arrow(nodes.take(rows), np.uint64).values[::2]
            ),
            "weights": append_unique_entry(weights, unique_weight[rows]),
        }
    )
