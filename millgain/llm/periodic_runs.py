"""Detect periodic runs (tandem repeats) in text and collapse each run to a single period.

Two suffixes ``q`` words apart with a common prefix of at least ``q`` words indicate a run with period ``q``.
``suffix_classes`` finds such pairs by merging suffixes in descending order of longest common prefix (LCP).
Only positions that become adjacent within a class are checked, which yields each run's smallest period
and none of its multiples. The pair that cannot be extended one word to the left marks the start of the run.

A text of ``n`` words takes ``O(n log^2 n)`` time regardless of its periods, and no shuffle is required.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millgain.llm.suffix_classes import neighbour_links, overlapping_neighbours
from millgain.llm.support.arrays import RaggedArray, concat_ranges, struct_array
from millgain.llm.support.frames import with_struct_fields
from millgain.llm.support.texts import Spans, block_udf, is_white_space

RESULT_TYPE = "struct<runs: array<struct<start: long, length: long, period: long>>, n_words_dropped: long, collapsed: string>"


def _encode_symbols(words: Spans, word_bytes: np.ndarray) -> RaggedArray:
    """Dictionary-encode the words and append a sentinel to each text. No symbol is shared between texts."""
    binary_words = RaggedArray.of_lengths(
        word_bytes, words.ends - words.starts
    ).to_binary()
    word_ids = binary_words.dictionary_encode().indices.to_numpy() + 1
    terminated = RaggedArray.of_lengths(
        np.insert(word_ids, words.offsets[1:], 0), np.diff(words.offsets) + 1
    )
    return terminated.holding(terminated.owners << 32 | terminated.values)


@dataclass(frozen=True)
class PeriodicRunDetector:
    """Detects runs that span at least ``min_words`` words and at least ``min_repeats`` periods."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self) -> None:
        if min(self.min_words, self.min_repeats) < 2:
            raise ValueError("min_words and min_repeats must be at least 2")

    def runs_in(self, symbols: np.ndarray) -> np.ndarray:
        """Return the runs in ``symbols`` as ``(start, period, length)`` rows, in ascending order."""
        min_overlap = self.min_words - self.min_words // self.min_repeats
        candidates = [
            (start, next_start - start, next_start - start + lcp)
            for start, next_start, lcp in overlapping_neighbours(
                neighbour_links(symbols, min_overlap).tolist()
            )
            if symbols.item(start - 1) != symbols.item(next_start - 1)
        ]
        runs = np.array(sorted(candidates), np.int64).reshape(-1, 3)
        return runs[
            runs[:, 2] >= np.maximum(self.min_words, self.min_repeats * runs[:, 1])
        ]

    def examine(self, texts: pa.Array) -> pa.Array:
        """Return a ``RESULT_TYPE`` struct for each text in a block. ``collapsed`` is null if no words are dropped."""
        text_bytes = RaggedArray.of_bytes(texts)
        in_word = ~is_white_space(text_bytes.values)
        words = Spans.of_runs(text_bytes, in_word)
        symbols = _encode_symbols(words, text_bytes.values[in_word])
        start, period, length = self.runs_in(symbols.values).T
        runs_by_text = RaggedArray(start, np.searchsorted(start, symbols.offsets))
        runs = struct_array(
            start=start - symbols.starts[runs_by_text.owners],
            length=length,
            period=period,
        )

        first_word = start - runs_by_text.owners
        n_words = len(words.starts)
        start_counts, end_counts = (
            np.bincount(first_word + offset, minlength=n_words + 1)
            for offset in (period, length)
        )
        dropped = np.flatnonzero(np.cumsum(start_counts - end_counts))
        keep_mask = np.repeat(runs_by_text.lengths > 0, text_bytes.lengths)
        keep_mask[
            concat_ranges(
                words.ends[dropped - 1], words.ends[dropped] - words.ends[dropped - 1]
            )
        ] = False
        return struct_array(
            runs=runs_by_text.holding(runs).to_lists(),
            n_words_dropped=np.diff(np.searchsorted(dropped, words.offsets)),
            collapsed=pc.if_else(
                runs_by_text.lengths > 0,
                text_bytes.where(keep_mask).to_binary().view(pa.string()),
                None,
            ),
        )


def find_periodic_runs(
    documents: DataFrame, detector: PeriodicRunDetector = PeriodicRunDetector()
) -> DataFrame:
    """Add the periodic ``runs`` of each full text, the ``collapsed`` text and ``n_words_dropped``.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. Each run has a ``start``, a
    ``length`` and its smallest ``period``, and is maximal: no adjacent word extends it. Runs may overlap or
    nest, and are sorted by start, then period. A word and its preceding whitespace are dropped if the word
    falls within any run after that run's first period.

    Null, empty and blank texts have no runs and are unchanged. Results depend only on the text, so null ids
    and duplicate rows need no special handling. Other columns are preserved unless an output column has the
    same name. Empty input gives empty output. Task memory scales with the longest text, at about 400 bytes
    per word in a repeat.
    """
    result_df = with_struct_fields(
        documents, block_udf(detector.examine, RESULT_TYPE)("text")
    )
    return result_df.withColumn("collapsed", F.coalesce("collapsed", "text"))


def most_repeated_run(runs: Column | str = "runs") -> Column:
    """Return the run with the highest exact length-to-period ratio (the first on ties), or null if there is none."""

    def max_by_repeats(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), max_by_repeats)
