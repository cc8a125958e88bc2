"""Vectorised polynomial hashes of byte ranges.

A range's hash depends on its bytes only, not on where it lies, on the process or
on the machine, so hashes from different tasks can be compared.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)
_BITS = 12


def mix(codes: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit codes so that all of their bits depend on each other."""
    codes = (codes ^ np.uint64(salt * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) * np.uint64(0xFF51AFD7ED558CCD)
    codes ^= codes >> np.uint64(32)
    codes *= np.uint64(0xC4CEB9FE1A85EC53)
    return codes ^ codes >> np.uint64(29)


@lru_cache(maxsize=8)
def _table(base: int, size: int) -> np.ndarray:
    table = np.full(size, base, np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


def _tables(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Two small tables: the power ``e`` of ``base`` modulo 2^64 is the product of entry
    ``e >> _BITS`` of the first and of the lowest ``_BITS`` bits of ``e`` of the second."""
    high = _table(pow(base, 1 << _BITS, 1 << 64), 1 << max(8, (size >> _BITS).bit_length()))
    return high, _table(base, 1 << _BITS)


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``data[start:end]`` for each pair, for an array of bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    high, low = _tables(_BASE, len(data))
    powers = (high[: (len(data) >> _BITS) + 1, None] * low).ravel()[: len(data)]
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers, out=sums[1:])
    high, low = _tables(_INVERSE, len(data))
    return mix((sums[ends] - sums[starts]) * high[starts >> _BITS] * low[starts & (1 << _BITS) - 1])


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start offsets of the words between ASCII white space."""
    solid = np.zeros(len(data) + 2, np.int8)
    solid[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    edges = np.diff(solid)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    return range_hashes(data, starts, ends), starts


def shingle_hashes(texts: list[bytes], size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and how many each text has.

    A text with fewer words has one shingle, made of all of them; a text without
    words has none.
    """
    data = np.frombuffer(b"\n".join((*texts, b"")), np.uint8)
    words, starts = word_hashes(data)
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    word_ends = np.searchsorted(starts, text_ends)
    counts = np.diff(word_ends, prepend=0)
    shingles = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    stop = np.repeat(word_ends, shingles)
    first = np.arange(len(stop)) + np.repeat(word_ends - counts - (np.cumsum(shingles) - shingles), shingles)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    code = np.zeros(len(stop), np.uint64)
    for k in range(size):
        code = code * np.uint64(_BASE) + np.where(first + k < stop, padded[first + k], 0).astype(np.uint64)
    return mix(code), shingles
