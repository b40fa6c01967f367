"""Vectorised 64-bit hashes of words and of sliding windows.

A buffer's prefix sums of ``symbol * base**position`` (modulo 2**64, an odd base, so powers have
inverses) give the hash of any stretch from two lookups.  Symbols are random 64-bit values and every
result is scrambled at the end, so equal stretches have equal hashes wherever they stand, and
unequal ones practically never do.  All inputs and outputs are NumPy arrays.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}
_SYMBOLS = np.random.default_rng(1).integers(1, 2**64 - 1, 256, dtype=np.uint64)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), kept for the next call up to a bounded size."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = max(n, 1 << 16)
        known = np.full(size, base, dtype=np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if size <= 1 << 23:
            _powers[base] = known
    return known[:n]


def stretch_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of symbols[starts[i]:ends[i]] for every i; symbols are 64-bit values."""
    sums = np.zeros(len(symbols) + 1, dtype=np.uint64)
    np.cumsum(symbols * _power(_BASE, len(symbols)), out=sums[1:])
    return scramble((sums[ends] - sums[starts]) * _power(_INVERSE, len(symbols) + 1)[starts])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, words_at_once: int = 1 << 16) -> np.ndarray:
    """The hash of each word data[starts[i]:ends[i]] of a byte buffer, in order of place."""
    found = np.empty(len(starts), dtype=np.uint64)
    for k in range(0, len(starts), words_at_once):
        a, b = starts[k: k + words_at_once], ends[k: k + words_at_once]
        found[k: k + len(a)] = stretch_hashes(byte_symbols(data[a[0]: b[-1]]), a - a[0], b - a[0])
    return found


def window_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """The hash of every window of `width` consecutive symbols; empty if there are fewer."""
    n = len(symbols) - width + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    sums = np.zeros(len(symbols) + 1, dtype=np.uint64)
    np.cumsum(symbols * _power(_BASE, len(symbols)), out=sums[1:])
    return scramble((sums[width:] - sums[:n]) * _power(_INVERSE, n))


def byte_symbols(data: np.ndarray) -> np.ndarray:
    """A 64-bit value for every byte."""
    return _SYMBOLS[data]


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words: runs of bytes other than space, tab, LF, VT, FF and CR."""
    word = np.zeros(len(data) + 2, dtype=np.int8)
    word[1:-1] = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    edge = np.flatnonzero(word[1:] != word[:-1])
    return edge[::2], edge[1::2]


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """For every window of `width` values, the index of the one whose upper half is smallest, leftmost on a tie."""
    n = len(values) - width + 1
    if n <= 0:
        return np.empty(0, dtype=np.int64)
    # A window is a suffix of one block and a prefix of the next, so two running minima suffice.
    blocks, half = -(-len(values) // width), np.uint64(32)
    grid = np.full(blocks * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    grid[: len(values)] = values >> half << half | np.arange(len(values), dtype=np.uint64)
    grid = grid.reshape(blocks, width)
    low = np.minimum(np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()[:n],
                     np.minimum.accumulate(grid, axis=1).ravel()[width - 1: width - 1 + n])
    return (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
