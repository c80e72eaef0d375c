"""Ragged arrays: variable-length rows stored in flat NumPy arrays for vectorized processing."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18
CHUNK_ROWS = 1 << 12


@dataclass(frozen=True)
class Ragged:
    """Ragged array where row `i` is `values[offsets[i]:offsets[i + 1]]`.

    Offsets start at 0 and end at `len(values)`.
    """

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_arrow(cls, column: pa.Array | pa.ChunkedArray, dtype=np.uint8) -> "Ragged":
        """View the bytes of a string or binary column as `dtype`. The column must have no nulls."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow array with one binary value per row."""
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self), dtype=np.int32), self.lengths)

    def with_values(self, values: np.ndarray) -> "Ragged":
        return Ragged(values, self.offsets)

    def take(self, row_indices: np.ndarray) -> "Ragged":
        return gather(
            self.values, self.offsets[row_indices], self.offsets[row_indices + 1]
        )

    def keep(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self, dtype=np.float64) -> np.ndarray:
        """Return the sum of each row, or 0 for empty rows."""
        non_empty = self.lengths > 0
        sums = np.zeros((len(self), *self.values.shape[1:]), dtype)
        sums[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return sums


def build_ranges(starts: np.ndarray, ends: np.ndarray) -> Ragged:
    """Build a ragged array with one row per half-open integer range `[start, end)`."""
    lengths = ends - starts
    ranges = Ragged.of_lengths(np.arange(lengths.sum()), lengths)
    ranges.values[:] += np.repeat(starts - ranges.offsets[:-1], lengths)
    return ranges


def gather(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Ragged:
    """Gather the slices `values[start:end]` into the rows of a ragged array."""
    indices = build_ranges(starts, ends)
    return indices.with_values(values[indices.values])


def chunk_bounds(offsets: np.ndarray, max_values: int) -> Iterator[tuple[int, int]]:
    """Yield `(start, stop)` bounds for chunks of at most `max_values` values and `CHUNK_ROWS` rows.

    A row longer than `max_values` gets its own chunk.
    """
    start, num_rows = 0, len(offsets) - 1
    while start < num_rows:
        size_bound = (
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1
        )
        stop = min(max(size_bound, start + 1), start + CHUNK_ROWS)
        yield start, stop
        start = stop


def iter_chunks(texts: pa.Array, target_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of a string column, each roughly `target_bytes` in size."""
    for start, stop in chunk_bounds(Ragged.from_arrow(texts).offsets, target_bytes):
        yield texts[start:stop]


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_run_start[1:])
    return is_run_start


def count_features(
    row_indices: np.ndarray, features: np.ndarray, num_rows: int, feature_bits: int
) -> tuple[Ragged, np.ndarray]:
    """Build a sparse count matrix, returned as each row's sorted distinct features and their counts.

    `features` must be less than `2 ** feature_bits`. `row_indices` gives the row of each feature.
    """
    key_dtype = np.uint32 if num_rows << feature_bits < 1 << 32 else np.uint64
    keys = row_indices.astype(key_dtype) << feature_bits
    keys |= features.astype(key_dtype, copy=False)
    keys.sort()
    run_starts = np.flatnonzero(run_start_mask(keys))
    unique_keys = keys[run_starts]
    offsets = np.searchsorted(
        unique_keys, np.arange(num_rows + 1, dtype=key_dtype) << feature_bits
    )
    column_indices = (unique_keys & ((1 << feature_bits) - 1)).astype(np.int32)
    return Ragged(column_indices, offsets), np.diff(run_starts, append=len(keys))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits using the SplitMix64 output function."""
    hashes = values.astype(np.uint64, copy=False) + np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> 30
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> 27
    hashes *= np.uint64(0x94D049BB133111EB)
    hashes ^= hashes >> 31
    return hashes


def seeded_uniforms(keys: np.ndarray, num_samples: int) -> np.ndarray:
    """For each key, `count` random numbers strictly between 0 and 1 that depend only on it."""
    random_bits = splitmix64(
        keys.astype(np.uint64)[:, None] ^ splitmix64(np.arange((num_samples + 1) // 2))
    )
    samples = (
        (random_bits.view(np.uint32)[:, :num_samples] >> 9)
        .view(np.int32)
        .astype(np.float32)
    )
    samples += np.float32(0.5)
    samples *= np.float32(2.0**-23)
    return samples
