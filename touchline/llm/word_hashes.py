"""Hashes of the words and word runs of many texts at once, in numpy."""

from __future__ import annotations

from functools import cache
from itertools import pairwise

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

#: A random number for each byte; A-Z get those of a-z, so words are compared without regard to ASCII case.
BYTES = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)
BYTES[65:91] = BYTES[97:123]


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finisher of splitmix64)."""
    x = x + np.uint64((salt + 1) * int(BASE) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: Values that are hashed at once, so that long texts take no more room than short ones.
PIECE = 1 << 16


@cache
def _first_powers(base: int) -> np.ndarray:
    powers = np.full(PIECE, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _powers(base: int, size: int) -> np.ndarray:
    """The powers of the base from 0 on. Only the first PIECE are kept between calls."""
    first = _first_powers(base)
    if size <= PIECE:
        return first[:size]
    steps = np.full(-(-size // PIECE), pow(base, PIECE, 1 << 64), np.uint64)
    steps[0] = 1
    return (np.cumprod(steps, dtype=np.uint64)[:, None] * first).ravel()[:size]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each values[start:end] that depends on the order: a polynomial, from differences of prefix sums.

    The starts ascend. Spans are hashed piece by piece, by where they start.
    """
    out = np.empty(len(starts), np.uint64)
    first = np.searchsorted(starts, np.arange(0, len(values) + PIECE + 1, PIECE)).tolist()
    for i, (low, high) in enumerate(pairwise(first)):
        if low == high:
            continue
        begin, stop = starts[low:high] - i * PIECE, ends[low:high] - i * PIECE
        part = values[i * PIECE : i * PIECE + int(stop.max())]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * _powers(int(BASE), len(part)), dtype=np.uint64, out=sums[1:])
        out[low:high] = (sums[stop] - sums[begin]) * _first_powers(int(INVERSE))[begin]
    return mix(out)


def word_hashes(text: np.ndarray, offsets: np.ndarray, cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word (run without ASCII white space), and where each text's words start (one more entry than texts).

    `cuts` are further places where a word ends and the next one starts.
    """
    edge = np.zeros(len(text) + 1, bool)
    if cuts is not None:
        edge[cuts] = True
    edge[offsets] = True
    word = (text != 32) & ((text < 9) | (text > 13))
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1] | edge[1:-1]
    last[:-1] &= ~word[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return span_hashes(BYTES[text], starts, ends), np.searchsorted(starts, offsets)
