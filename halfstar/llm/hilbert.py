"""Hilbert curve sort keys, which preserve locality: points with nearby keys are close in space."""

import numpy as np


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates below ``2 ** bits`` (Skilling, 2004)."""
    axes = coordinates.T.astype(np.int64)
    if len(axes) * bits > 63:
        raise ValueError("a key has at most 63 bits")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            upper_half = axis >> level & 1
            swap_bits = (axes[0] ^ axis) & low_mask * (1 - upper_half)
            axes[0] ^= swap_bits | low_mask * upper_half
            axis ^= swap_bits

    keys = np.zeros(len(coordinates), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits form a Gray code, so each decoded bit depends on the previous one.
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
