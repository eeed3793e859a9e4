"""Task-local shingle sets and parity sketches for the Jaccard similarity join.

A parity sketch XORs each shingle into one of its cells. Shingles that two sets share cancel out, so
the Hamming distance of their sketches never exceeds the size of their symmetric difference. Two sets
that meet the threshold differ in at most ``d`` shingles, and therefore in at most ``d`` cells. By the
pigeonhole principle they agree on ``k`` of their first ``d + k`` cells, under any common ordering.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from millgain.llm.support.arrays import (
    RaggedArray,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    record_batch,
    struct_array,
    window_hashes,
)
from millgain.llm.support.texts import iter_blocks, find_word_spans

PROFILE_TYPE = "struct<n_shingles: long, digest: long, check: long, n_decisive: long, cells: array<long>>"
CELL_SCHEMA = "node long, band long, n_spare long, cells array<long>"
PAIR_SCHEMA = "node long, partner long, similarity double"

# Spare cells beyond the required d + 1 let a set skip its empty and high-frequency cells.
SPARE_SHARE = 0.5
SPARE_CELLS = 32
SCREEN_BITS_PER_DIFFERENCE = 16

# A set emits one extra cell, and requires one extra match, per this many differences allowed in its band.
DIFFERENCES_PER_EXTRA_CELL = 16

SHINGLE_BLOCK_BYTES = 2**20


def _size_band(size: np.ndarray) -> np.ndarray:
    """Return the band of each set size, defined as its bit length."""
    return np.frexp(size)[1].astype(np.int64)


def _sort_by_size(tile: pa.RecordBatch, column: str) -> tuple[RaggedArray, np.ndarray]:
    """Return a tile's shingle sets and the values of ``column``, both sorted by ascending set size."""
    order = pc.sort_indices(pc.binary_length(tile["shingles"]))
    return (
        RaggedArray.of_bytes(tile["shingles"].take(order), np.uint64),
        tile[column].take(order).to_numpy(),
    )


def bit_sketches(sets: RaggedArray, n_words: int) -> np.ndarray:
    """Build a parity sketch of each set with one bit per cell, packed into ``n_words`` 64-bit words."""
    bits = sets.values % (64 * n_words)
    sketches = np.zeros((len(sets), n_words), np.uint64)
    np.bitwise_xor.at(
        sketches.ravel(),
        sets.owners * n_words + (bits >> 6).astype(np.int64),
        1 << (bits & 63),
    )
    return sketches


@dataclass(frozen=True)
class Sketches:
    """Parity sketches, with one row of cells per set and size band that could contain a match."""

    sets: np.ndarray
    bands: np.ndarray
    n_needed: np.ndarray
    cells: RaggedArray
    loads: np.ndarray

    def fullest(self, counts: np.ndarray) -> RaggedArray:
        """Select each row's top ``counts`` cells by shingle count, breaking ties by position."""
        sort_keys = (self.cells.owners << 8) - np.minimum(self.loads, 255)
        selected = np.argsort(sort_keys, kind="stable")[
            concat_ranges(self.cells.starts, counts)
        ]
        return RaggedArray.of_lengths(self.cells.values[selected], counts)


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words``
    words produces a single shingle containing all of them.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def max_difference(self, size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference between a set of this size and any matching set."""
        numer, denom = self._ratio
        return size * (denom - numer) // numer

    def sets(self, texts: pa.Array) -> RaggedArray:
        """Return the distinct shingle hashes of each text, in ascending order."""
        words = find_word_spans(RaggedArray.of_bytes(pc.ascii_lower(texts))).hashes()
        offsets = lengths_to_offsets(words.lengths + self.shingle_words)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], words.lengths)] = words.values
        counts = np.maximum(words.lengths - self.shingle_words + 1, words.lengths > 0)
        hashes = window_hashes(padded, self.shingle_words)[
            concat_ranges(offsets[:-1], counts)
        ]
        shingles = RaggedArray.of_lengths(hashes, counts)
        for row in range(len(shingles)):
            shingles[row].sort()
        is_first_occurrence = hashes != np.roll(hashes, 1)
        is_first_occurrence[shingles.starts[counts > 0]] = True
        return shingles.where(is_first_occurrence)

    def sketch(self, sets: RaggedArray) -> Sketches:
        """Sketch each set for its own size band and every lower band that could contain a match."""
        numer, denom = self._ratio
        min_bands = _size_band(-(-sets.lengths * numer // denom))
        n_bands = np.where(
            sets.lengths > 0, _size_band(sets.lengths) - min_bands + 1, 0
        )
        rows = np.repeat(np.arange(len(sets)), n_bands)
        bands = concat_ranges(min_bands, n_bands)
        max_sizes = (1 << bands) - 1
        widths = ((self.max_difference(max_sizes) + 1) * (1 + SPARE_SHARE)).astype(
            np.int64
        ) + SPARE_CELLS

        # The sorted hashes are bucketed by their high bits, so each cell's shingles are contiguous.
        shingles = sets.take(rows)
        cell_offsets = lengths_to_offsets(widths)
        high_bits = (shingles.values >> 33).astype(np.int64)
        row_ids = shingles.owners
        loads = np.bincount(
            cell_offsets[row_ids] + (high_bits * widths[row_ids] >> 31),
            minlength=cell_offsets[-1],
        )
        prefix_xor = np.bitwise_xor.accumulate(np.insert(shingles.values, 0, 0))[
            lengths_to_offsets(loads)
        ]
        cells = (
            prefix_xor[1:] ^ prefix_xor[:-1] ^ mix64(concat_ranges(bands << 40, widths))
        )
        n_needed = self.max_difference(np.minimum(shingles.lengths, max_sizes)) + 1
        return Sketches(rows, bands, n_needed, RaggedArray(cells, cell_offsets), loads)

    def profile(self, texts: pa.Array) -> pa.Array:
        """Summarize each text's shingle set by its size, a 128-bit digest and its most populated cells.

        If at least ``n_decisive`` of those cells are unique to the set, too few remain for it to have a match.
        """
        sets = self.sets(texts)
        sketches = self.sketch(sets)
        n_extra = self.max_difference(1 << sketches.bands) // DIFFERENCES_PER_EXTRA_CELL
        set_offsets = np.searchsorted(sketches.sets, np.arange(len(sets) + 1))
        top_cells = sketches.fullest(sketches.n_needed + n_extra).joined(set_offsets)
        return struct_array(
            n_shingles=sets.lengths,
            digest=sets.sums(),
            check=sets.holding(mix64(sets.values)).sums(),
            n_decisive=top_cells.lengths - np.append(n_extra, 0)[set_offsets[:-1]],
            cells=top_cells.to_lists(),
        )

    def all_cells(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the full sketches of serialized shingle sets, with the number of spare cells in each."""
        for block in iter_blocks(batches, "shingles", SHINGLE_BLOCK_BYTES):
            sketches = self.sketch(RaggedArray.of_bytes(block["shingles"], np.uint64))
            yield record_batch(
                node=block["node"].take(sketches.sets),
                band=sketches.bands,
                n_spare=sketches.cells.lengths - sketches.n_needed,
                cells=sketches.cells.to_lists(),
            )

    def _verified(
        self, sets: RaggedArray, labels: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(row, matching later rows, similarities)`` for sets sorted by ascending size.

        Sets with equal ``labels`` are not compared. The caller may update ``labels`` between iterations.
        """
        (numer, denom), sizes = self._ratio, sets.lengths
        codes, uniques = pd.factorize(sets.values)
        encoded_sets = sets.holding(codes)
        in_probe_set = np.zeros(len(uniques), bool)
        bands = _size_band(sizes)
        candidate_ends = np.searchsorted(sizes, sizes * denom // numer, side="right")

        for band in np.unique(bands):
            start, end = np.searchsorted(bands, [band, band + 1])
            n_words = (
                int(self.max_difference(sizes[end - 1]))
                * SCREEN_BITS_PER_DIFFERENCE
                // 64
                + 1
            )
            sketches = bit_sketches(
                sets.take(np.arange(start, candidate_ends[end - 1])), n_words
            )
            for row in range(start, end):
                candidates = (
                    row
                    + 1
                    + np.flatnonzero(
                        labels[row + 1 : candidate_ends[row]] != labels[row]
                    )
                )
                distances = np.bitwise_count(
                    sketches[candidates - start] ^ sketches[row - start]
                ).sum(1, np.int64)
                candidates = candidates[
                    distances * (denom + numer)
                    <= (sizes[row] + sizes[candidates]) * (denom - numer)
                ]
                if len(candidates):
                    in_probe_set[encoded_sets[row]] = True
                    candidate_sets = encoded_sets.take(candidates)
                    intersection = candidate_sets.holding(
                        in_probe_set[candidate_sets.values]
                    ).sums(np.int64)
                    in_probe_set[encoded_sets[row]] = False
                    union = sizes[row] + sizes[candidates] - intersection
                    is_match = intersection * denom >= union * numer
                    yield row, candidates[is_match], (intersection / union)[is_match]

    def connect(self, tile: pa.RecordBatch) -> pa.RecordBatch:
        """Return spanning edges for a tile's similar sets. Sets with the same ``root`` are already connected."""
        sets, initial_roots = _sort_by_size(tile, "root")
        roots = initial_roots.copy()
        for row, matches, _ in self._verified(sets, roots):
            roots_to_merge = roots[np.append(matches, row)]
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        node, root = np.unique(
            [initial_roots[roots != initial_roots], roots[roots != initial_roots]],
            axis=1,
        )
        return record_batch(node=node, root=root)

    def pair(self, tile: pa.RecordBatch) -> pa.RecordBatch:
        """Return all matching pairs across a tile's two partitions, or within its single partition."""
        sets, nodes = _sort_by_size(tile, "node")
        labels = (
            nodes
            if tile["low"][0] == tile["high"][0]
            else _sort_by_size(tile, "part")[1]
        )
        batches = [
            record_batch(node=nodes[:0], partner=nodes[:0], similarity=np.zeros(0))
        ]
        for row, matches, similarity in self._verified(sets, labels):
            batches.append(
                record_batch(
                    node=nodes[[row] * len(matches)],
                    partner=nodes[matches],
                    similarity=similarity,
                )
            )
        return pa.concat_batches(batches)
