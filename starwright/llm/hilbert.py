"""Hilbert curve indexing, based on Skilling, "Programming the Hilbert curve" (2004)."""

import numpy as np


def compute_hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates. Cells with consecutive keys are adjacent.

    Coordinates range from 0 to ``2**bits - 1``, and each row must fit in 63 bits in total.
    """
    axes = list(coordinates.T.astype(np.int64))
    # Rotate and reflect each sub-cube, from the coarsest level to the finest.
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_upper = (axis >> level) & 1 == 1
            swap_mask = np.where(is_upper, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_upper, low_mask, swap_mask)
            axis ^= swap_mask

    keys = np.zeros(len(coordinates), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            # Decode the interleaved bits as a Gray code: each key bit is the parity of all bits so far.
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
