"""Interpolated Kneser-Ney character n-gram models, estimated with DataFrame operations.

The log-probability of a character is a sum of weights: a log backoff weight for each of its contexts
seen in training, and a weight for each of its n-grams seen in training. A model is therefore stored as
a sorted array of hashes with one weight per hash, and contains only the entries observed in its own
language.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millgain.llm.support.arrays import (
    RaggedArray,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    record_batch,
    struct_array,
    to_arrow,
    window_hashes,
)
from millgain.llm.support.mapped import MappedColumn, distribute_columns
from millgain.llm.support.texts import (
    block_udf,
    iter_blocks,
    to_python_strings,
    to_word_stream,
)
from millgain.operators.joins import (
    find_skewed_keys,
    materialize_with_stats,
    salted_join,
)
from millgain.sources.shipping import ship_library
from millgain.sources.workspace import materialize

# The lowest order backs off to a uniform distribution over all code points.
BASE_PROBABILITY = 1 / (sys.maxunicode + 1)

# A task flushes its partial counts once it has buffered more than this many rows.
MAX_PENDING_COUNTS = 2**20

# Target number of entries per task when sorting the models and writing their files.
ENTRIES_PER_TASK = 2**20

# Each language has two models: the final one, and a trial one trained without the held-out (``spare``) texts.
MODEL_KEY = ["trial", "lang"]
LOOKUP_TYPE = "struct<n_chars: long, sums: array<double>>"


def _grams(texts: pa.Array, order: int) -> tuple[np.ndarray, RaggedArray]:
    """Return the distinct n-grams as rows of code points, and each text as indices into those rows.

    Texts are normalized to lowercase letters and combining marks, with one space after each word.
    A text without letters has no n-grams.
    """
    has_letter = (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    stream = to_word_stream(to_python_strings(texts), "LM", lead=order - 1)
    lengths = (stream.lengths - (order - 1)) * has_letter
    starts = concat_ranges(stream.starts, lengths)
    ngram_ids, unique_hashes = pd.factorize(
        window_hashes(stream.values, order)[starts], size_hint=2**15
    )
    unique_starts = np.empty(len(unique_hashes), np.int64)
    unique_starts[ngram_ids] = starts
    return stream.values[
        unique_starts[:, None] + np.arange(order)
    ], RaggedArray.of_lengths(ngram_ids, lengths)


def _ngram_suffix_hashes(code_points: np.ndarray, is_context: bool) -> np.ndarray:
    """Hash every suffix of each row, as a context or an n-gram. Index ``[k]`` holds the length-``k`` suffix hashes."""
    hashes = [mix64(np.full(len(code_points), 1 + is_context))]
    for column in code_points.T[::-1]:
        hashes.append(mix64(hashes[-1] + column))
    return np.array(hashes)


def _hash_column(name: str, order: int, is_context: bool) -> Column:
    def hash_entries(entries: pa.Array) -> pa.Array:
        code_points = np.array(
            [entry.rjust(order) for entry in to_python_strings(entries)], f"<U{order}"
        ).view("<u4")
        suffix_hashes = _ngram_suffix_hashes(code_points.reshape(-1, order), is_context)
        return to_arrow(
            suffix_hashes[pc.utf8_length(entries).to_numpy(), np.arange(len(entries))]
        )

    return block_udf(hash_entries, "long")(name).alias("hash")


def count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Return partial n-gram counts as ``(lang, spare, gram, n)``, pre-aggregated within each task."""

    def merge_counts(partial_counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        grouped = pa.Table.from_batches(partial_counts).group_by(
            ["lang", "spare", "gram"], use_threads=False
        )
        return (
            grouped.aggregate([("n", "sum")])
            .rename_columns({"n_sum": "n"})
            .to_batches()
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for block in iter_blocks(batches, "text"):
            ngrams, ngram_ids = _grams(block["text"], order)
            group_keys = block[
                "lang"
            ].dictionary_encode().indices.to_numpy() * 2 + np.asarray(block["spare"])
            _, first_rows, group_ids = np.unique(
                group_keys, return_index=True, return_inverse=True
            )
            counts = np.bincount(
                ngram_ids.values * len(first_rows)
                + np.repeat(group_ids, ngram_ids.lengths)
            )
            ngram_idx, group_idx = np.divmod(np.flatnonzero(counts), len(first_rows))
            pending.append(
                record_batch(
                    lang=block["lang"].take(first_rows[group_idx]),
                    spare=block["spare"].take(first_rows[group_idx]),
                    gram=pa.array(
                        ngrams.view(f"<U{order}").ravel().tolist(), pa.string()
                    ).take(ngram_idx),
                    n=counts[counts > 0],
                )
            )
            if sum(map(len, pending)) > MAX_PENDING_COUNTS:
                yield from merge_counts(pending)
                pending = []
        if pending:
            yield from merge_counts(pending)

    ship_library(texts.sparkSession)
    return texts.mapInArrow(
        count_partition, "lang string, spare boolean, gram string, n long"
    )


def kneser_ney_weights(counts: DataFrame, order: int) -> DataFrame:
    """Compute each model's ``(hash, weight)`` entries from its highest-order n-gram counts.

    Lower orders use continuation counts: the number of distinct preceding characters. Each order has the
    discount ``n1 / (n1 + 2 n2)``, with one added to both counts so that it lies strictly between 0 and 1.
    """
    longer_expr = (
        f"explode(transform(sequence(2, {order}), k -> right(gram, k))) AS longer"
    )
    continuations = counts.selectExpr(*MODEL_KEY, longer_expr).distinct()
    lower_counts = continuations.groupBy(
        *MODEL_KEY, F.expr("substr(longer, 2) AS gram")
    ).agg(F.count("*").alias("n"))
    ngrams = materialize(
        counts.unionByName(lower_counts).withColumn("k", F.length("gram"))
    )

    discount = F.expr(
        "(count_if(n = 1) + 1) / (count_if(n = 1) + 2 * count_if(n = 2) + 3) AS discount"
    )
    discounts = materialize_with_stats(
        ngrams.groupBy(*MODEL_KEY, "k").agg(discount)
    ).for_join
    context_window = Window.partitionBy(*MODEL_KEY, "context")
    context_total = F.sum("n").over(context_window)
    terms = materialize(
        ngrams.join(discounts, [*MODEL_KEY, "k"])
        .withColumn("context", F.expr("left(gram, k - 1)"))
        .withColumns(
            {
                "own": (F.col("n") - F.col("discount")) / context_total,
                "backoff": F.col("discount")
                * F.count("*").over(context_window)
                / context_total,
            }
        )
    )

    # Join each n-gram to its suffixes and interpolate their probabilities, lowest order first.
    suffixes_expr = "explode(transform(sequence(1, k), j -> right(gram, j))) AS gram"
    term_key = F.xxhash64(*MODEL_KEY, "gram").alias("term")
    suffixes = terms.selectExpr(*MODEL_KEY, "gram AS top", suffixes_expr).select(
        *MODEL_KEY, "top", term_key
    )
    sorted_terms = F.sort_array(F.collect_list(F.struct("k", "own", "backoff"))).alias(
        "rungs"
    )
    lower_prob = f"aggregate(slice(rungs, 1, size(rungs) - 1), {BASE_PROBABILITY}D, (p, r) -> r.own + r.backoff * p)"
    ngram_weights = (
        salted_join(
            suffixes,
            terms.select(term_key, "k", "own", "backoff"),
            ["term"],
            find_skewed_keys(suffixes, ["term"]),
        )
        .groupBy(*MODEL_KEY, "top")
        .agg(sorted_terms)
        .selectExpr(
            *MODEL_KEY, "top", f"{lower_prob} AS lower", "element_at(rungs, -1) AS last"
        )
        .select(
            *MODEL_KEY,
            _hash_column("top", order, is_context=False),
            F.expr("log1p(last.own / (last.backoff * lower)) AS weight"),
        )
    )
    contexts = terms.groupBy(*MODEL_KEY, "context").agg(
        F.max("backoff").alias("backoff")
    )
    context_hash = _hash_column("context", order, is_context=True)
    return ngram_weights.union(
        contexts.select(*MODEL_KEY, context_hash, F.log("backoff"))
    )


@dataclass(frozen=True)
class WeightTable:
    """Model weights for a set of languages. ``extents`` holds each model's slice of both columns, sorted by hash."""

    order: int
    hashes: MappedColumn
    weights: MappedColumn
    extents: list[slice]

    def look_up(self, texts: pa.Array) -> pa.Array:
        """Return each text's number of scored characters and its total weight under each language."""
        ngrams, ngram_ids = _grams(texts, self.order)
        keys = np.vstack(
            [
                _ngram_suffix_hashes(ngrams, False)[1:],
                _ngram_suffix_hashes(ngrams[:, :-1], True),
            ]
        ).view(np.int64)
        key_ids, unique_keys = pd.factorize(keys.ravel(), sort=True)
        sums = np.zeros((len(texts), len(self.extents)))
        for lang_idx, extent in enumerate(self.extents):
            if extent.stop > extent.start:
                hashes = self.hashes.open()[extent]
                weights = self.weights.open()[extent]
                positions = np.searchsorted(hashes[:-1], unique_keys)
                key_weights = np.where(
                    hashes[positions] == unique_keys, weights[positions], 0
                )
                ngram_weights = (
                    key_weights.take(key_ids).reshape(keys.shape).sum(axis=0)
                )
                sums[:, lang_idx] = ngram_ids.holding(
                    ngram_weights.take(ngram_ids.values)
                ).sums()
        language_sums = RaggedArray.of_lengths(
            sums.ravel(), [len(self.extents)] * len(texts)
        )
        return struct_array(n_chars=ngram_ids.lengths, sums=language_sums.to_lists())


def build_weight_tables(
    counts: DataFrame, order: int
) -> tuple[list[str], WeightTable, WeightTable]:
    """Return the languages in code point order, and their final and trial tables, distributed to the executors."""
    entries = materialize_with_stats(kneser_ney_weights(counts, order))
    sizes = sorted(entries.frame.groupBy(MODEL_KEY).count().collect())
    bounds = pairwise(lengths_to_offsets([size for _, _, size in sizes]).tolist())
    extents = {
        (trial, lang): slice(*span)
        for (trial, lang, _), span in zip(sizes, bounds, strict=True)
    }
    partitioned = entries.frame.repartitionByRange(
        math.ceil(entries.n_rows / ENTRIES_PER_TASK) or 1, *MODEL_KEY, "hash"
    )
    columns = distribute_columns(
        partitioned.sortWithinPartitions(*MODEL_KEY, "hash").select("hash", "weight")
    )
    languages = [lang for trial, lang in extents if not trial]
    final, trial = (
        [extents.get((is_trial, lang), slice(0, 0)) for lang in languages]
        for is_trial in (False, True)
    )
    return (
        languages,
        WeightTable(order, *columns, final),
        WeightTable(order, *columns, trial),
    )
