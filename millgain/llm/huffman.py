"""Canonical, length-limited Huffman codes over token ids."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from millgain.llm.support.arrays import RaggedArray, lengths_to_offsets

# A code must fit in four bytes regardless of its starting bit offset.
MAX_CODE_BITS = 24


def limited_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute the code lengths, up to ``max_bits``, that minimise the encoded size. Unused ids get 0.

    Uses the package-merge algorithm. Each level pairs up the items of the level below and merges those
    packages with the symbols. A symbol's code length is the number of levels at which it is selected.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"cannot code {len(used_ids)} ids in {max_bits} bits; the most is {MAX_CODE_BITS} bits"
        )
    ids_by_count = used_ids[np.argsort(counts[used_ids], kind="stable")]
    weights = counts[ids_by_count].astype(np.int64)

    packages, levels = weights[:0], []
    for _ in range(max_bits):
        items = np.concatenate([weights, packages])
        order = np.argsort(items, kind="stable")
        levels.append(order < len(weights))
        packages = items[order][: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.int64)
    n_selected = max(2 * len(used_ids) - 2, 1)
    for is_symbol in reversed(levels):
        n_symbols = is_symbol[:n_selected].sum()
        lengths[ids_by_count[:n_symbols]] += 1
        n_selected = 2 * (n_selected - n_symbols)
    return lengths


@dataclass(frozen=True)
class HuffmanCode:
    """A canonical Huffman code built from code lengths. Codes are assigned in order of length, then id."""

    lengths: np.ndarray

    @cached_property
    def _longest(self) -> int:
        return int(self.lengths.max(initial=1))

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table that maps each ``_longest``-bit pattern to the id whose code is its prefix."""
        used_ids = np.flatnonzero(self.lengths).astype(np.int32)
        ids_by_length = used_ids[np.argsort(self.lengths[used_ids], kind="stable")]
        return np.repeat(
            ids_by_length, 1 << (self._longest - self.lengths[ids_by_length])
        )

    @cached_property
    def _codes(self) -> np.ndarray:
        """The code for each id, left-aligned in a 64-bit word."""
        ids, first_patterns = np.unique(self._table, return_index=True)
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[ids] = first_patterns.astype(np.uint64) << (64 - self._longest)
        return codes

    def encode(self, ids: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
        """Return the encoded rows, each padded to a byte boundary, and each id's bit offset in the whole buffer."""
        unpadded_offsets = lengths_to_offsets(self.lengths.take(ids.values))
        byte_offsets = lengths_to_offsets(
            (np.diff(unpadded_offsets[ids.offsets]) + 7) // 8
        )
        bit_offsets = unpadded_offsets[:-1] + np.repeat(
            8 * byte_offsets[:-1] - unpadded_offsets[ids.starts], ids.lengths
        )

        # Add each code to a 64-bit accumulator aligned with its 32-bit word, since it may extend into the next word.
        accumulators = np.zeros(byte_offsets[-1] // 4 + 2, np.uint64)
        np.add.at(
            accumulators,
            bit_offsets >> 5,
            self._codes.take(ids.values) >> (bit_offsets & 31).view(np.uint64),
        )
        words = ((accumulators >> 32) | np.roll(accumulators, 1)).astype(">u4")
        return (
            RaggedArray(words.view(np.uint8)[: byte_offsets[-1]], byte_offsets),
            bit_offsets,
        )

    def decode(
        self, data: np.ndarray, checkpoints: np.ndarray, counts: np.ndarray
    ) -> RaggedArray:
        """Decode independent blocks, where block ``i`` has ``counts[i]`` ids starting at bit ``checkpoints[i]``.

        Decoding is vectorised across blocks, with one table lookup per block at each step.
        """
        padded = np.concatenate([data, np.zeros(4, np.uint8)])
        word_at_byte = np.ndarray(len(data) + 1, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        blocks = RaggedArray.of_lengths(np.empty(counts.sum(), np.int32), counts)
        longest_first = np.argsort(-counts, kind="stable")
        bit_offsets = checkpoints[longest_first]
        output_starts = blocks.starts[longest_first]
        n_active_blocks = np.searchsorted(
            -counts[longest_first], -np.arange(counts.max(initial=0))
        )
        for step, n_blocks in enumerate(n_active_blocks):
            active_offsets = bit_offsets[:n_blocks]
            patterns = word_at_byte.take(active_offsets >> 3) >> (
                32 - self._longest - (active_offsets & 7)
            )
            ids = self._table.take(patterns & (2**self._longest - 1))
            blocks.values[output_starts[:n_blocks] + step] = ids
            active_offsets += self.lengths.take(ids)
        return blocks
