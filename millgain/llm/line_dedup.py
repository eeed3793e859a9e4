"""Deduplicate runs of consecutive lines across a corpus using winnowing.

1. Convert each document to an array of line hashes. A window is a minimal run of lines that meets the
   length threshold, and the minimum hash in each window is a fingerprint. Any duplicate run that meets
   the threshold contains a full window, so its occurrences are guaranteed to share a fingerprint.
2. Join positions on their fingerprints. Most have no match and are dropped.
3. Extend each match left and right until it meets the threshold. Comparing the positions of a frequent
   line pairwise would be quadratic, and comparing each with the first would miss runs shared only by
   later occurrences. Instead, extend all positions at once and group the extensions by hash. All but
   the earliest in each group are duplicates.
4. Merge overlapping or adjacent duplicates into maximal runs and remove them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millgain.llm.support.arrays import (
    RaggedArray,
    mix64,
    lengths_to_offsets,
    record_batch,
    span_hashes,
    struct_array,
)
from millgain.llm.support.frames import (
    ROW_KEY,
    join_by_row_key,
    row_key,
    with_struct_fields,
)
from millgain.llm.support.texts import (
    Spans,
    block_udf,
    iter_blocks,
    to_python_strings,
    find_word_spans,
)
from millgain.operators.joins import join_summary, materialize_with_stats
from millgain.sources.workspace import materialize

OUTLINE_TYPE = "struct<hashes: array<long>, n_words: array<int>, selected: array<int>>"
EXTENSION_SCHEMA = "run long, key_id long, key_text long, first int, last int"
EDIT_TYPE = "struct<text: string, n_lines_removed: long, removed: array<struct<first: int, last: int>>>"
BYTES_PER_RUN = 32
BLANK_CHARS = " \t\n\v\f\r"


@dataclass(frozen=True)
class WinnowingConfig:
    """Length thresholds for deduplication: a run needs at least ``min_lines`` lines or ``min_words`` words."""

    min_lines: int = 3
    min_words: int = 50

    def __post_init__(self) -> None:
        if min(self.min_lines, self.min_words) < 1:
            raise ValueError("min_lines and min_words must be at least 1")

    def _rightward(self, n_words: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last line of the shortest qualifying run starting at each line, if there is one."""
        word_offsets = lengths_to_offsets(n_words.values)
        first = np.arange(len(n_words.values))
        last_by_words = (
            np.searchsorted(word_offsets, word_offsets[:-1] + self.min_words) - 1
        )
        last = np.minimum(first + self.min_lines - 1, last_by_words)
        in_bounds = last < n_words.offsets[1:][n_words.owners]
        return first[in_bounds], last[in_bounds]

    def _leftward(self, n_words: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last line of the shortest qualifying run ending at each line, if there is one."""
        n_lines = len(n_words.values)
        first, last = self._rightward(
            RaggedArray(n_words.values[::-1], n_lines - n_words.offsets[::-1])
        )
        return n_lines - 1 - last, n_lines - 1 - first

    def select(self, hashes: np.ndarray, n_words: RaggedArray) -> np.ndarray:
        """Return a mask of the fingerprint lines, taking the rightmost minimum hash in each window."""
        first, last = self._rightward(n_words)
        is_shortest = np.diff(last, append=len(hashes)) > 0
        first = first[is_shortest]
        last = last[is_shortest]
        min_idx = first
        for step in range(1, (last - first).max(initial=0) + 1):
            line_idx = np.minimum(first + step, last)
            min_idx = np.where(hashes[line_idx] <= hashes[min_idx], line_idx, min_idx)
        return np.bincount(min_idx, minlength=len(hashes)) > 0

    def outline(self, texts: pa.Array) -> pa.Array:
        """Return the hashes and word counts of each text's non-blank lines, and its fingerprint positions."""
        data = RaggedArray.of_bytes(texts)
        words = find_word_spans(data)
        lines = Spans.of_runs(data, data.values != ord("\n"))
        first, end = np.searchsorted(words.starts, [lines.starts, lines.ends])
        has_words = end > first
        n_words = RaggedArray((end - first).astype(np.int32), lines.offsets).where(
            has_words
        )
        hashes = span_hashes(
            data.values, words.starts[first[has_words]], words.ends[end[has_words] - 1]
        )
        positions = n_words.holding(
            (np.arange(len(hashes)) - n_words.starts[n_words.owners]).astype(np.int32)
        )
        return struct_array(
            hashes=n_words.holding(hashes).to_lists(),
            n_words=n_words.to_lists(),
            selected=positions.where(self.select(hashes, n_words)).to_lists(),
        )

    def extend(self, outlines: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the bounds and hash of every run that covers a ``matched`` position and just meets the threshold."""
        for block in iter_blocks(outlines, "hashes"):
            hashes, n_words, matched = (
                RaggedArray.of_lists(block[c]) for c in ("hashes", "n_words", "matched")
            )
            seeds = np.sort(matched.values + hashes.starts[matched.owners])
            first, last = np.unique(
                np.hstack([self._rightward(n_words), self._leftward(n_words)]), axis=1
            )
            has_seed = np.searchsorted(seeds, first) < np.searchsorted(
                seeds, last, side="right"
            )
            first, last = first[has_seed], last[has_seed]

            run_hashes = np.zeros(len(first), np.uint64)
            line_hashes = hashes.values.view(np.uint64)
            for step in range((last - first).max(initial=0) + 1):
                in_run = first + step <= last
                run_hashes[in_run] = mix64(
                    run_hashes[in_run] + line_hashes[first[in_run] + step]
                )
            row_idx = hashes.owners[first]
            yield record_batch(
                run=run_hashes,
                **{name: block[name].take(row_idx) for name in ROW_KEY},
                first=(first - hashes.starts[row_idx]).astype(np.int32),
                last=(last - hashes.starts[row_idx]).astype(np.int32),
            )


def _find_repeated_runs(documents: DataFrame, config: WinnowingConfig) -> DataFrame:
    """Return each document's ``runs`` that duplicate an earlier run, as index ranges over its non-blank lines."""
    outline = block_udf(config.outline, OUTLINE_TYPE)("text").alias("outline")
    outlines = materialize(
        documents.select(*row_key(documents), outline).select(*ROW_KEY, "outline.*")
    )

    positions = outlines.select(
        *ROW_KEY, "hashes", F.explode("selected").alias("position")
    )
    fingerprints = positions.selectExpr(
        *ROW_KEY, "position", "hashes[position] AS fingerprint"
    )
    duplicate_fingerprints = (
        fingerprints.groupBy("fingerprint")
        .agg(F.count("*").alias("n_rows"))
        .where("n_rows > 1")
    )
    matches = join_summary(
        fingerprints, duplicate_fingerprints, ["fingerprint"], "left_semi"
    )
    matched_positions = matches.groupBy(*ROW_KEY).agg(
        F.collect_set("position").alias("matched")
    )

    candidates = outlines.drop("selected").join(matched_positions, ROW_KEY)
    extensions = materialize(candidates.mapInArrow(config.extend, EXTENSION_SCHEMA))
    location = F.struct(*ROW_KEY, "first")
    first_occurrences = extensions.groupBy("run").agg(
        F.min(location).alias("origin"), F.count("*").alias("n_rows")
    )
    duplicates = join_summary(
        extensions, first_occurrences.where("n_rows > 1"), ["run"]
    ).where(location > F.col("origin"))
    return duplicates.groupBy(*ROW_KEY).agg(
        F.collect_set(F.struct("first", "last")).alias("runs")
    )


def _remove_runs(text: str, runs: list[dict[str, int]]) -> dict:
    merged: list[list[int]] = []
    for first, last in sorted((run["first"], run["last"]) for run in runs):
        if merged and first <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], last)
        else:
            merged.append([first, last])
    lines = text.split("\n")
    line_numbers = [
        index for index, line in enumerate(lines) if line.strip(BLANK_CHARS)
    ]
    output_lines, cursor = [], 0
    for first, last in merged:
        output_lines += lines[cursor : line_numbers[first]]
        cursor = line_numbers[last] + 1
    return {
        "text": "\n".join(output_lines + lines[cursor:]),
        "n_lines_removed": sum(last - first + 1 for first, last in merged),
        "removed": [
            {"first": line_numbers[first], "last": line_numbers[last]}
            for first, last in merged
        ],
    }


def _remove_runs_batch(texts: pa.Array, runs: pa.Array) -> pa.Array:
    edits = [
        None if text_runs is None else _remove_runs(text, text_runs)
        for text, text_runs in zip(
            to_python_strings(texts), runs.to_pylist(), strict=True
        )
    ]
    return pa.array(
        edits,
        pa.struct(
            {"text": pa.string(), "n_lines_removed": pa.int64(), "removed": runs.type}
        ),
    )


def delete_repeated_runs(
    documents: DataFrame, config: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Remove from ``text`` every run of lines that meets the length threshold and duplicates an earlier run.

    Runs are ordered by document id and then by starting line, so the first occurrence of a line is
    always kept. Lines are compared ignoring leading and trailing whitespace. Blank lines neither count
    toward a run nor break it, and are removed only from inside a removed run. Adds ``n_lines_removed``
    (non-blank lines) and ``removed`` (each run's zero-based first and last line in the original text).

    No rows are dropped. Null and blank texts are unchanged. Null ids sort last, and different texts with
    the same id are ordered by hash. Rows with the same id and text are treated as one document, and every
    copy is returned. Other columns are preserved unless they share a name with an output column. Empty
    input produces empty output. Task memory scales with the longest text.
    """
    duplicates = materialize_with_stats(
        _find_repeated_runs(documents, config), n_runs="coalesce(sum(size(runs)), 0)"
    )
    runs = replace(
        duplicates,
        n_bytes=duplicates.n_bytes + BYTES_PER_RUN * duplicates.figures["n_runs"],
    ).for_join
    text = documents["text"]
    remove_runs_udf = F.arrow_udf(_remove_runs_batch, EDIT_TYPE).asNondeterministic()
    edit = remove_runs_udf(F.when(runs["runs"].isNotNull(), text), runs["runs"])
    unchanged = F.struct(text, F.lit(0), F.array()).cast(EDIT_TYPE)
    deduplicated = with_struct_fields(
        join_by_row_key(documents, runs, "left"), F.coalesce(edit, unchanged)
    )
    return deduplicated.drop(runs["runs"])
