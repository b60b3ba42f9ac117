"""Suffix sorting by hash comparison.

The common extension of two suffixes is found by binary search over polynomial hashes of their prefixes, so a
comparison takes a logarithmic number of steps however long the suffixes agree. A bottom-up merge sort uses such
comparisons, for all groups of suffixes at once.
"""

from __future__ import annotations

import numpy as np

from loanlens.llm.text import SliceHashes


def common_extension(hashes: SliceHashes, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many bytes the suffixes at a and b share, up to ``most``."""
    low, high = np.zeros(len(a), dtype=np.int64), most.copy()
    while (open_ := low < high).any():
        middle = (low + high + 1) // 2
        same = hashes.of(a, a + middle) == hashes.of(b, b + middle)
        low, high = np.where(open_ & same, middle, low), np.where(open_ & ~same, middle - 1, high)
    return low


def sort_suffixes(
    data: np.ndarray, hashes: SliceHashes, starts: np.ndarray, lengths: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes data[start : start + length] within consecutive groups of the given sizes.

    Returns the order and, for each place in it, the bytes shared with the place before (0 at a group's start).
    """
    count = len(starts)
    order = np.arange(count)
    head = np.repeat(np.cumsum(sizes) - sizes, sizes)
    tail = head + np.repeat(sizes, sizes)
    place = np.arange(count) - head

    def before(a: np.ndarray, b: np.ndarray, ties: np.ndarray) -> np.ndarray:
        most = np.minimum(lengths[a], lengths[b])
        shared = common_extension(hashes, starts[a], starts[b], most)
        ended = shared == most
        at = np.where(ended, 0, shared)
        smaller = data[np.minimum(starts[a] + at, len(data) - 1)] < data[np.minimum(starts[b] + at, len(data) - 1)]
        return np.where(ended, (lengths[a] < lengths[b]) | ((lengths[a] == lengths[b]) & ties), smaller)

    width = 1
    while width < sizes.max(initial=0):
        run = place // width
        other = head + (run ^ 1) * width
        active = np.flatnonzero((other < tail) | (run % 2 == 1))
        low = other[active]
        high = np.minimum(low + width, tail[active])
        first, ties = low.copy(), run[active] % 2 == 1  # equal suffixes of the left run come first
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            less = before(order[middle], order[active[open_]], ties[open_])
            low[open_] = np.where(less, middle + 1, low[open_])
            high[open_] = np.where(less, high[open_], middle)
        target = head[active] + run[active] // 2 * 2 * width + place[active] % width + low - first
        merged = order.copy()
        merged[target] = order[active]
        order, width = merged, 2 * width

    shared = np.zeros(count, dtype=np.int64)
    inner = np.flatnonzero(place > 0)
    a, b = order[inner - 1], order[inner]
    shared[inner] = common_extension(hashes, starts[a], starts[b], np.minimum(lengths[a], lengths[b]))
    return order, shared
