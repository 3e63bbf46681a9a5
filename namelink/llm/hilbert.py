"""Hilbert curve indices in any number of dimensions (Skilling, "Programming the Hilbert curve", 2004)."""

import numpy as np


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Encode each row of coordinates as a byte key that sorts in Hilbert curve order.

    Coordinates must be below 2^`bits`, with `bits` at most 16. Consecutive cells on the curve are adjacent, so a
    contiguous key range has a small bounding box.
    """
    axes = np.array(coordinates.T, np.uint16, order="C")
    for level in range(bits - 1, 0, -1):
        low_bits_mask = np.uint16((1 << level) - 1)
        for axis in axes:
            # Within a cell the curve is reflected or has two axes swapped. Undo that transform for all lower bits.
            reflect_mask = (axis >> level & 1) * low_bits_mask
            swap_mask = (axes[0] ^ axis) & low_bits_mask & ~reflect_mask
            axes[0] ^= reflect_mask | swap_mask
            axis ^= swap_mask
    gray_code = np.concatenate(
        [(axes >> level & 1).astype(np.uint8) for level in reversed(range(bits))]
    )
    return np.ascontiguousarray(
        np.packbits(np.bitwise_xor.accumulate(gray_code), axis=0).T
    )
