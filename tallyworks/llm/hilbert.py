"""Hilbert curve indexing (Skilling, "Programming the Hilbert curve", 2004)."""

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of `cells`. Consecutive keys map to adjacent cells.

    Coordinates must be less than `2 ** bits`, with at most 63 bits in total across all dimensions.
    """
    axes = cells.T.astype(np.int64)
    if len(axes) * bits > 63:
        raise ValueError("the key would not fit into 63 bits")

    # From the most significant bit down, invert or swap the lower bits to orient each sub-cube.
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask

    # Interleave the bits and decode the resulting Gray code to get the key.
    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = (keys << 1) | ((keys ^ (axis >> level)) & 1)
    return keys
