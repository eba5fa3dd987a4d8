"""Positions on a Hilbert curve for whole arrays of points."""

from __future__ import annotations


def hilbert_keys(cells, bits: int):
    """Keys of points along the Hilbert curve, as unsigned 64-bit integers.

    ``cells`` has a row per point and a column per dimension, with integers under ``2 ** bits``;
    dimensions times bits may be 64 at most. Cells that follow one another on the curve touch.
    """
    import numpy as np
    x = np.array(cells, dtype=np.uint64).T.copy()
    dims, one = len(x), np.uint64(1)
    # Undo, from the coarsest level on, the turns that the curve takes in each half.
    for level in range(bits - 1, 0, -1):
        below = (one << np.uint64(level)) - one
        for d in range(dims):
            upper = (x[d] >> np.uint64(level)) & one == 1
            swap = np.where(upper, 0, (x[0] ^ x[d]) & below)
            x[0] ^= np.where(upper, below, swap)
            x[d] ^= swap
    # The order of the cells within each level is a Gray code.
    for d in range(1, dims):
        x[d] ^= x[d - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> np.uint64(level)) & one == 1, (one << np.uint64(level)) - one, 0)
    x ^= flip
    keys = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for d in range(dims):
            keys = (keys << one) | ((x[d] >> np.uint64(level)) & one)
    return keys
