"""Equivalence classes of suffixes, merged in descending order of longest common prefix (LCP) length.

Suffixes that share a prefix of any given length are contiguous in a suffix array. Processing adjacent
pairs by descending LCP, like edges in Kruskal's algorithm, therefore builds the classes for every
prefix length, and two suffixes first join the same class at exactly their LCP length.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np

# Maximum positions per chunk of a sorted set, which limits how many elements an insertion shifts.
CHUNK_POSITIONS = 2_048


def _group_starts(sorted_keys: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each element of ``sorted_keys``."""
    indices = np.arange(len(sorted_keys))
    return np.maximum.accumulate(indices * (np.diff(sorted_keys, prepend=-1) != 0))


def compute_prefix_ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """Rank suffixes by prefix doubling: level ``k`` uses the first ``2 ** k`` symbols, and the last has no ties.

    The last symbol must be a unique sentinel. Only tied suffixes are sorted again, so text without
    long repeats finishes in a few progressively smaller rounds.
    """
    levels: list[np.ndarray] = []
    ranks = np.zeros(len(symbols), np.int32)
    tied = np.arange(len(symbols))
    keys = symbols
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        group_starts = _group_starts(keys[order])
        ranks = ranks.copy()
        ranks[tied] += group_starts - _group_starts(ranks[tied])
        tied = tied[np.bincount(group_starts)[group_starts] > 1]
        keys = ranks[tied].astype(np.int64) << 32 | ranks[tied + 2 ** len(levels)]
        levels.append(ranks)
    return levels


def neighbour_links(symbols: np.ndarray, min_lcp: int) -> np.ndarray:
    """Return ``(lcp, position, position)`` for suffix array neighbours with ``lcp >= min_lcp``, longest first."""
    levels = compute_prefix_ranks(symbols)
    filter_level = min_lcp.bit_length() - 1
    if len(levels) <= filter_level:
        return np.zeros((0, 3), np.int64)
    suffix_array = np.empty(len(symbols), np.int64)
    suffix_array[levels[-1]] = np.arange(len(symbols))
    candidates = np.flatnonzero(np.diff(levels[filter_level][suffix_array]) == 0)
    left = suffix_array[candidates]
    right = suffix_array[candidates + 1]
    lcp = np.zeros(len(candidates), np.int64)
    for level, ranks in reversed(list(enumerate(levels))):
        lcp += (ranks[left + lcp] == ranks[right + lcp]) * 2**level
    edges = np.column_stack([lcp, left, right])[lcp >= min_lcp]
    return edges[np.argsort(-edges[:, 0])]


class OrderedPositions:
    """A sorted set of positions that returns the predecessor and successor on insertion."""

    __slots__ = ("_borders", "_chunks", "size")

    def __init__(self, position: int) -> None:
        self._chunks = [[position]]
        self._borders = []
        self.size = 1

    def __iter__(self) -> Iterator[int]:
        return chain.from_iterable(self._chunks)

    def add(self, position: int) -> tuple[float, float]:
        """Insert a position and return its predecessor (``-inf`` if none) and successor (``inf`` if none)."""
        chunks, boundaries = self._chunks, self._borders
        chunk_index = bisect_left(boundaries, position)
        chunk = chunks[chunk_index]
        insert_index = bisect_left(chunk, position)
        predecessor = chunk[insert_index - 1] if insert_index else -math.inf
        if insert_index < len(chunk):
            successor = chunk[insert_index]
        else:
            successor = (
                boundaries[chunk_index] if chunk_index < len(boundaries) else math.inf
            )
        chunk.insert(insert_index, position)
        self.size += 1
        if len(chunk) > CHUNK_POSITIONS:
            mid = len(chunk) // 2
            chunks[chunk_index : chunk_index + 1] = chunk[:mid], chunk[mid:]
            boundaries.insert(chunk_index, chunk[mid])
        return predecessor, successor


def overlapping_neighbours(
    edges: Iterable[Iterable[int]],
) -> Iterator[tuple[int, int, int]]:
    """Merge classes along the edges from ``neighbour_links``, yielding ``(position, later position, lcp)``.

    A pair is yielded when it first becomes adjacent within a class, if its LCP is at least its distance.
    Classes are merged by size, smaller into larger, so no position moves more than ``log2(n)`` times.
    """
    class_by_position: dict[int, OrderedPositions] = {}
    for lcp, left, right in edges:
        larger = class_by_position.get(left)
        smaller = class_by_position.get(right)
        if smaller and (not larger or larger.size < smaller.size):
            left, right, larger, smaller = right, left, smaller, larger
        if not larger:
            larger = class_by_position[left] = OrderedPositions(left)
        to_merge = [*(smaller or [right]), math.inf]
        for i in range(len(to_merge) - 1):
            position = to_merge[i]
            predecessor, successor = larger.add(position)
            class_by_position[position] = larger
            if position - predecessor <= lcp and predecessor != to_merge[i - 1]:
                yield predecessor, position, lcp
            if successor - position <= lcp and successor < to_merge[i + 1]:
                yield position, successor, lcp
