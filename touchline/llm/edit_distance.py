"""Edit distances by Myers' bit-parallel method."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence

import numpy as np

#: The longest sequence that fits into one machine word, and how many pairs are compared at once.
WORD, PAIRS = 64, 4096


def _distances(item: Sequence[Hashable], other: Sequence[Hashable], anywhere: bool) -> Iterator[int]:
    """The distance between the item and other[:end], or the nearest other[start:end] if `anywhere`, for each end from 1.

    A column of the distance table is two bit vectors: where it rises and where it falls from one row to the next.
    """
    where: dict[Hashable, int] = defaultdict(int)
    for i, c in enumerate(item):
        where[c] |= 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance, first = full, 0, len(item), int(not anywhere)
    for c in other:
        same = where.get(c, 0)
        equal = (((same & up) + up) ^ up) | same | down
        rise, fall = down | (full & ~(equal | up)), up & equal
        distance += bool(rise & top) - bool(fall & top)
        rise, fall = (rise << 1 | first) & full, (fall << 1) & full
        up, down = fall | (full & ~(equal | rise)), rise & equal
        yield distance


def nearest(item: str, text: str) -> tuple[int, int]:
    """The least edit distance between a non-empty item and any part of the text, and where the first such part ends."""
    best = (len(item), 0)
    for end, distance in enumerate(_distances(item, text, True), 1):
        if distance < best[0]:
            best = (distance, end)
    return best


def edit_distance(a: Sequence[Hashable], b: Sequence[Hashable]) -> int:
    """How many insertions, removals and replacements make one sequence the other."""
    if not len(a) or not len(b):
        return len(a) + len(b)
    distance = 0
    for distance in _distances(a, b, False):
        pass
    return distance


def edit_distances(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The edit distance of the sequences a and b of each pair, many pairs at once.

    Sequence k is values[starts[k] : starts[k] + sizes[k]]; none is empty, and a pair's shorter one has WORD values at most.
    """
    out = np.empty(len(a), np.int64)
    swap = sizes[a] > sizes[b]
    a, b = np.where(swap, b, a), np.where(swap, a, b)
    order = np.argsort(-sizes[b], kind="stable")  # those still unfinished are always the first rows
    for low in range(0, len(order), PAIRS):
        own = order[low : low + PAIRS]
        item, other, height, width = starts[a[own]], starts[b[own]], sizes[a[own]], sizes[b[own]]
        column = np.arange(height.max())
        items = values[np.minimum(item[:, None] + column, len(values) - 1)]
        inside = column < height[:, None]
        top = (height - 1).astype(np.uint64)
        up, down = np.full(len(own), ~np.uint64(0)), np.zeros(len(own), np.uint64)
        distance = height.astype(np.int64)
        same = np.zeros((len(own), WORD // 8), np.uint8)
        for step, n in enumerate(np.searchsorted(-width, -np.arange(width[0])).tolist()):
            bits = np.packbits((items[:n] == values[other[:n] + step, None]) & inside[:n], axis=1, bitorder="little")
            same[:n, : bits.shape[1]] = bits
            now, rising, falling = same[:n].view("<u8")[:, 0], up[:n], down[:n]
            equal = (((now & rising) + rising) ^ rising) | now | falling
            rise, fall = falling | ~(equal | rising), rising & equal
            distance[:n] += ((rise >> top[:n]) & np.uint64(1)).astype(np.int64) - ((fall >> top[:n]) & np.uint64(1)).astype(np.int64)
            rise, fall = (rise << np.uint64(1)) | np.uint64(1), fall << np.uint64(1)
            up[:n], down[:n] = fall | ~(equal | rise), rise & equal
        out[own] = distance
    return out
