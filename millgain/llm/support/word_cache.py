"""Caching of word encodings, since a few frequent words make up most of any text."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd

from millgain.llm.support.arrays import RaggedArray, concat_ranges
from millgain.llm.support.texts import Spans

SLOT_BITS = 21
POOL_SIZE = 2**23


class WordCache:
    """A fixed-size, direct-mapped cache for a function that encodes words as sequences of 32-bit integers.

    Each word is keyed by its 64-bit hash and maps to one slot, from which a later word may evict it.
    Encodings are stored in a shared pool, and the cache is cleared when the pool is full.
    """

    def __init__(self, encode: Callable[[RaggedArray], RaggedArray]) -> None:
        self._encode = encode
        self._hashes = np.zeros(2**SLOT_BITS, np.uint64)
        self._extents = np.zeros((2**SLOT_BITS, 2), np.int32)
        self._pool = np.empty(POOL_SIZE, np.int32)
        self._used = 0

    def look_up(self, words: Spans) -> tuple[RaggedArray, np.ndarray]:
        """Return the encodings of the distinct words, and each input word's row index into them."""
        word_ids, hashes = pd.factorize(words.hashes().values)
        span_indices = np.empty(len(hashes), np.int64)
        span_indices[word_ids] = np.arange(len(word_ids))
        slots = (hashes >> (64 - SLOT_BITS)).astype(np.int64)
        is_hit = self._hashes[slots] == hashes
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)

        starts, lengths = self._extents.take(slots[hits], axis=0).T
        new_encodings = self._encode(words.contents(span_indices[misses]))
        values = np.concatenate(
            [self._pool[concat_ranges(starts, lengths)], new_encodings.values]
        )
        self._remember(slots[misses], hashes[misses], new_encodings)

        row_indices = np.empty(len(hashes), np.int64)
        row_indices[np.concatenate([hits, misses])] = np.arange(len(hashes))
        return (
            RaggedArray.of_lengths(
                values, np.concatenate([lengths, new_encodings.lengths])
            ),
            row_indices[word_ids],
        )

    def _remember(
        self, slots: np.ndarray, hashes: np.ndarray, encodings: RaggedArray
    ) -> None:
        end = self._used + len(encodings.values)
        if end > len(self._pool):
            self._hashes[:], self._used = 0, 0
            return
        self._pool[self._used : end] = encodings.values
        self._hashes[slots] = hashes
        owns_slot = self._hashes[slots] == hashes
        self._extents[slots[owns_slot]] = np.column_stack(
            [self._used + encodings.starts, encodings.lengths]
        )[owns_slot]
        self._used = end
