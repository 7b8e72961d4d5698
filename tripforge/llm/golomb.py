"""Golomb-Rice codes for sorted lists of distinct whole numbers."""

from __future__ import annotations

import struct

import numpy as np

HEADER = "<IBQ"


def encode_sorted(values: np.ndarray) -> bytes:
    """Compress ascending distinct uint64 values.

    Gaps are cut into a quotient in unary and a remainder of fixed width near the
    binary logarithm of the mean gap. All quotients stand before all remainders, so
    that both parts decode without a loop over values.
    """
    if not len(values):
        return struct.pack(HEADER, 0, 0, 0)
    gaps = np.diff(values).astype(np.uint64)
    mean = int(values[-1] - values[0]) // max(len(gaps), 1)
    width = max(mean.bit_length() - 1, 0)
    quotients = (gaps >> np.uint64(width)).astype(np.int64)
    unary = np.zeros(int(quotients.sum()) + len(gaps), np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    shifts = np.arange(width - 1, -1, -1, dtype=np.uint64)
    remainders = ((gaps[:, None] >> shifts) & np.uint64(1)).astype(np.uint8)
    bits = np.concatenate([unary, remainders.ravel()])
    return struct.pack(HEADER, len(values), width, int(values[0])) + np.packbits(bits).tobytes()


def decode_sorted(code: bytes) -> np.ndarray:
    """The values that :func:`encode_sorted` compressed."""
    count, width, first = struct.unpack_from(HEADER, code)
    if count < 2:
        return np.full(count, first, np.uint64)
    bits = np.unpackbits(np.frombuffer(code, np.uint8, offset=struct.calcsize(HEADER)))
    ends = _first_ones(bits, count - 1)
    quotients = np.diff(ends, prepend=-1) - 1
    start = int(ends[-1]) + 1
    remainders = np.zeros(count - 1, np.uint64)
    table = bits[start : start + (count - 1) * width].reshape(count - 1, width)
    for column in range(width):
        remainders = (remainders << np.uint64(1)) | table[:, column]
    gaps = (quotients.astype(np.uint64) << np.uint64(width)) | remainders
    return np.concatenate([[np.uint64(first)], np.uint64(first) + np.cumsum(gaps, dtype=np.uint64)])


def _first_ones(bits: np.ndarray, count: int) -> np.ndarray:
    """Positions of the first ``count`` ones; unary parts are at most 3 bits a value on average."""
    size = 4 * count + 64
    while True:
        ones = np.flatnonzero(bits[:size])
        if len(ones) >= count:
            return ones[:count]
        size *= 2
