"""Executor-side text processing: split batches into memory-bounded blocks and read bytes, words or characters."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from millgain.llm.support.arrays import RaggedArray, concat_ranges, span_hashes
from millgain.sources.shipping import ship_library

BLOCK_BYTES = 2**19

SPACE = ord(" ")

# Unicode has no letters or digits beyond its first four planes.
CODE_POINT_LIMIT = 4 * 2**16


def block_slices(column: pa.Array, block_size: int = BLOCK_BYTES) -> Iterator[slice]:
    """Return row slices that each cover about ``block_size`` bytes or list items."""
    lengths = (
        column.value_lengths()
        if pa.types.is_nested(column.type)
        else pc.binary_length(column)
    )
    block_ids = np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64) // block_size
    block_starts = np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*block_starts, len(column)]))


def iter_blocks(
    batches: Iterable[pa.RecordBatch], column: str, block_size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into blocks based on the size of ``column``."""
    for batch in batches:
        for block in block_slices(batch[column], block_size):
            yield batch[block]


def block_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to one block of rows at a time.

    The UDF is marked non-deterministic only to stop Spark from inlining it into a filter and evaluating it twice.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            for block in block_slices(column):
                yield func(column[block])

    ship_library(SparkSession.active())
    return F.arrow_udf(apply, return_type).asNondeterministic()


@dataclass(frozen=True)
class Spans:
    """Index ranges into ``values``, such as words. Text ``i`` contains spans ``offsets[i]:offsets[i + 1]``."""

    values: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_runs(cls, texts: RaggedArray, mask: np.ndarray) -> Spans:
        """Build spans from the maximal runs within each text where ``mask`` is true."""
        continues_run = np.zeros(len(mask) + 1, bool)
        np.logical_and(mask[1:], mask[:-1], out=continues_run[1:-1])
        continues_run[texts.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return cls(texts.values, starts, ends, np.searchsorted(starts, texts.offsets))

    @classmethod
    def of_cuts(cls, texts: RaggedArray, split_before: np.ndarray) -> Spans:
        """Split each text before every position where ``split_before`` is true, keeping all values."""
        is_boundary = np.append(split_before, True)
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return cls(
            texts.values,
            boundaries[:-1],
            boundaries[1:],
            np.searchsorted(boundaries, texts.offsets),
        )

    def hashes(self) -> RaggedArray:
        """Return the span hashes, with one row per text."""
        return RaggedArray(
            span_hashes(self.values, self.starts, self.ends), self.offsets
        )

    def contents(self, indices: np.ndarray) -> RaggedArray:
        lengths = self.ends[indices] - self.starts[indices]
        return RaggedArray.of_lengths(
            self.values[concat_ranges(self.starts[indices], lengths)], lengths
        )


def is_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == SPACE) | ((data >= ord("\t")) & (data <= ord("\r")))


def find_word_spans(texts: RaggedArray) -> Spans:
    """Find the spans delimited by ASCII whitespace in UTF-8 encoded texts."""
    return Spans.of_runs(texts, ~is_white_space(texts.values))


def to_python_strings(texts: pa.Array) -> list[str]:
    """Decode to Python strings. Nulls become empty strings, and invalid UTF-8 becomes replacement characters."""
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return [(text or b"").decode(errors="replace") for text in encoded]


@cache
def _build_case_fold_table(categories: str) -> np.ndarray:
    table = np.full(sys.maxunicode + 1, SPACE, np.uint32)
    code_points = [
        code
        for code in range(CODE_POINT_LIMIT)
        if unicodedata.category(chr(code))[0] in categories
    ]
    table[code_points] = [ord(chr(code).lower()[0]) for code in code_points]
    return table


def fold_case(texts: list[str], categories: str) -> RaggedArray:
    """Map each character to one lowercase code point, or to a space if it is outside the Unicode ``categories``."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return RaggedArray.of_lengths(
        _build_case_fold_table(categories).take(code_points),
        [len(text) for text in texts],
    )


def to_word_stream(texts: list[str], categories: str, lead: int) -> RaggedArray:
    """Normalize each text to ``lead`` spaces followed by its case-folded words, each with one trailing space."""
    characters = fold_case([f"{' ' * lead}{text} " for text in texts], categories)
    in_word = characters.values != SPACE
    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[concat_ranges(characters.starts, np.full(len(texts), lead))] = True
    return characters.where(keep_mask)
