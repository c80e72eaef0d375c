"""Packing of documents into training sequences, keeping similar documents adjacent.

Each document's hashed token counts are projected to a few dimensions, and the documents are
range-sorted by the Hilbert index of that point. They are concatenated in that order and split
every `length` tokens, so only the final sequence may need padding.

Texts are tokenized once. The sort and running sum use only keys and lengths, and the token ids
are shuffled once, in the narrowest dtype that fits them.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.arrays import (
    CHUNK_BYTES,
    Ragged,
    chunk_bounds,
    count_features,
    splitmix64,
    build_ranges,
)
from tallyworks.llm.hilbert import hilbert_keys
from tallyworks.llm.runtime import configure_session, text_or_empty
from tallyworks.llm.tokenizing import ENCODING_CHUNK_BYTES, Vocabulary
from tallyworks.operators.ordered import with_running_sums
from tallyworks.sources.scratch import materialize

DIMENSIONS = 6
BITS_PER_DIMENSION = 10

_FEATURE_BITS = 16
_ID_TYPE = np.dtype("<u4")
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, curve_key long"
)


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, length: int = 1024, end_id: int = 0
) -> DataFrame:
    """Split documents (integer `doc_id`, `text`) into pieces that fill `length`-token sequences.

    Each piece contains `length` tokens of its document beginning at `start`, stored in `ids` as
    little-endian 32-bit integers, and is placed at `offset` in sequence `sequence_id`. Sequence ids
    are consecutive from 0. `doc_tokens` includes the `end_id` appended to every document.

    Null or empty text is encoded as just `end_id`. Every row is packed, including duplicates and
    rows with a null id. Ties on the Hilbert key are broken by `doc_id` and then by content, so the
    result is independent of partitioning.
    """
    if length < 1:
        raise ValueError("a sequence must hold at least one token")
    configure_session(docs.sparkSession)
    id_type = np.promote_types(vocabulary.id_type, np.min_scalar_type(end_id))
    encoded = docs.select(
        F.col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )
    encoded = encoded.mapInArrow(
        partial(_encode_batches, vocabulary=vocabulary, end_id=id_type.type(end_id)),
        "doc_id long, curve_key long, doc_tokens long, ids binary",
    ).withColumns(
        {"content": F.xxhash64("ids"), "row": F.monotonically_increasing_id()}
    )
    encoded = materialize(encoded, "tokens")

    sort_keys = ["curve_key", "doc_id", "content", "row"]
    end_offsets = with_running_sums(
        encoded.select(*sort_keys, "doc_tokens"), sort_keys, {"end": "doc_tokens"}
    )
    docs_with_offsets = encoded.join(
        end_offsets.select("row", "end").hint("shuffle_hash"), "row"
    )
    return docs_with_offsets.mapInArrow(
        partial(_cut, length=length, id_type=id_type), _PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, ordered `doc_ids`, `n_tokens` and all `ids`.

    A short sequence is padded to `length`, unless its token count is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("parts"), F.sum("length").alias("n_tokens")
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padding = F.lit(np.array(pad_id, _ID_TYPE).tobytes())
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        length
    )
    return sequences.select(
        "sequence_id",
        F.col("parts.doc_id").alias("doc_ids"),
        "n_tokens",
        F.rpad(ids, (padded_length * _ID_TYPE.itemsize).cast("int"), padding).alias(
            "ids"
        ),
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    end_id: np.unsignedinteger,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in chunk_bounds(
            Ragged.from_arrow(batch["text"]).offsets, ENCODING_CHUNK_BYTES
        ):
            encoded = vocabulary.encode(batch["text"][start:stop])
            for chunk_start, chunk_stop in chunk_bounds(encoded.offsets, CHUNK_BYTES):
                chunk = encoded.take(np.arange(chunk_start, chunk_stop))
                terminated_ids = np.insert(
                    chunk.values.astype(end_id.dtype), chunk.offsets[1:], end_id
                )
                ids = Ragged.of_lengths(terminated_ids, chunk.lengths + 1)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][
                            start + chunk_start : start + chunk_stop
                        ],
                        "curve_key": _compute_hilbert_keys(ids),
                        "doc_tokens": ids.lengths,
                        "ids": ids.to_arrow(),
                    }
                )


def _compute_hilbert_keys(ids: Ragged) -> np.ndarray:
    """Compute Hilbert keys from a random sign projection of L2-normalized log token counts.

    The weights are integers, so the sums are exact and identical texts always get the same key.
    """
    features = splitmix64(ids.values) >> (64 - _FEATURE_BITS)
    columns, counts = count_features(ids.owners, features, len(ids), _FEATURE_BITS)
    weights = np.frexp(counts)[1]
    sign_bits = splitmix64(columns.values).astype(np.int32)
    projections = [
        columns.with_values(weights * ((sign_bits >> axis & 1) * 2 - 1)).sums(np.int64)
        for axis in range(DIMENSIONS)
    ]
    points = np.array(projections) / np.sqrt(
        columns.with_values(weights**2).sums(np.int64)
    )
    cells = (np.tanh(points.T / 2) + 1) / 2 * ((1 << BITS_PER_DIMENSION) - 1)
    return hilbert_keys(cells, BITS_PER_DIMENSION)


def _cut(
    batches: Iterator[pa.RecordBatch], length: int, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Split each document at sequence boundaries, given its exclusive corpus token offset `end`."""
    for batch in batches:
        for chunk_start, chunk_stop in chunk_bounds(
            Ragged.from_arrow(batch["ids"]).offsets, 8 * CHUNK_BYTES
        ):
            docs = batch[chunk_start:chunk_stop]
            doc_ends = docs["end"].to_numpy()
            doc_starts = doc_ends - docs["doc_tokens"].to_numpy()
            sequence_ranges = build_ranges(
                doc_starts // length, (doc_ends - 1) // length + 1
            )
            doc_indices = sequence_ranges.owners
            sequence_ids = sequence_ranges.values
            piece_starts = np.maximum(doc_starts[doc_indices], sequence_ids * length)
            piece_lengths = (
                np.minimum(doc_ends[doc_indices], (sequence_ids + 1) * length)
                - piece_starts
            )
            ids = Ragged.from_arrow(docs["ids"], id_type).values.astype(_ID_TYPE)
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"].take(doc_indices),
                    "start": piece_starts - doc_starts[doc_indices],
                    "length": piece_lengths,
                    "ids": Ragged.of_lengths(ids, piece_lengths).to_arrow(),
                    "doc_tokens": docs["doc_tokens"].take(doc_indices),
                    "sequence_id": sequence_ids,
                    "offset": piece_starts % length,
                    "curve_key": docs["curve_key"].take(doc_indices),
                }
            )
