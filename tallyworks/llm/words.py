"""Vectorised word tokenisation and hashing over UTF-8 bytes.

A word is a run of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.llm.arrays import Ragged, gather, splitmix64, build_ranges

_SPACE = ord(" ")
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()
_BYTE_MASKS = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


def split_words(text: Column) -> Column:
    """Tokenise text into an array of words using built-in Spark functions."""
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(
        lowercased, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0
    )


@dataclass(frozen=True)
class Words:
    """A tokenised batch of texts. `raw` concatenates the texts, each followed by a space.

    `folded` is the same buffer with A-Z lowercased and non-word bytes replaced by spaces. Word `i`
    spans bytes `starts[i]:ends[i]`, and text `t` spans words `offsets[t]:offsets[t + 1]`.
    """

    raw: Ragged
    folded: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def find(cls, texts: pa.Array) -> "Words":
        raw = Ragged.from_arrow(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        folded = np.frombuffer(
            raw.values.tobytes().translate(_NORMALISATION_TABLE), np.uint8
        )
        boundaries = np.flatnonzero(np.diff(folded != _SPACE, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(raw, folded, starts, ends, np.searchsorted(starts, raw.offsets))

    def hashes(self) -> Ragged:
        """Return the 64-bit word hashes for each text."""
        return Ragged(hash_slices(self.folded, self.starts, self.ends), self.offsets)


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each `data[start:end]`, reading in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return splitmix64(uint64_view[start] & _BYTE_MASKS[np.minimum(end - start, 8)])

    hashes = hash_chunks(starts, ends)
    long_idx = np.flatnonzero(ends - starts > 8)
    chunk_idx = build_ranges(
        np.ones_like(long_idx), (ends[long_idx] - starts[long_idx] + 7) // 8
    )
    slice_idx = long_idx[chunk_idx.owners]
    tail_hashes = hash_chunks(
        starts[slice_idx] + 8 * chunk_idx.values, ends[slice_idx]
    ) + chunk_idx.values.astype(np.uint64)
    hashes[long_idx] += chunk_idx.with_values(splitmix64(tail_hashes)).sums(np.uint64)
    return hashes


def sliding_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Combine each sliding window of `size` hashes into a single hash."""
    num_windows = max(len(hashes) - size + 1, 0)
    combined = hashes[:num_windows].astype(np.uint64)
    for offset in range(1, size):
        combined *= _HASH_MULTIPLIER
        combined += hashes[offset : offset + num_windows]
    return splitmix64(combined)


def shingles(words: Ragged, size: int) -> Ragged:
    """Return the hashes of each row's `size`-word shingles, in order."""
    starts = words.offsets[:-1]
    ends = np.maximum(words.offsets[1:] - size + 1, starts)
    return gather(sliding_hashes(words.values, size), starts, ends)
