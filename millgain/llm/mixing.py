"""Mix sources to target weights with exact word budgets, using only DataFrame functions.

Each document is hashed to a pseudo-random sampling key. Documents are range-sorted by that key within
each source, and distributed prefix sums give the number of words preceding each one. A source is repeated
for as many full epochs as its budget allows, followed by a partial epoch that uses up the exact remainder.

Only ids, keys and sizes are sorted. The texts are joined to one row per source that holds its cutoff.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millgain.llm.support.frames import WHITE_SPACE, has_word, word_count
from millgain.llm.support.prefix_sums import prefix_sums
from millgain.operators.joins import (
    MaterializedFrame,
    materialize_with_stats,
    salted_join,
)
from millgain.sources.workspace import materialize

WORD_END = f"(?<=[^{WHITE_SPACE}])(?=[{WHITE_SPACE}])"


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a data mix.

    ``weights`` maps sources to weights; unlisted sources are excluded. A sequence of weights is assigned
    round-robin to the sources in code point order, with the null source last. The total word budget is
    ``share`` times the corpus word count. Each source is capped at ``max_epochs``, and any shortfall is
    redistributed to the others by weight. The mix is under budget only if all sources are exhausted.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1, 2, 3)
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or not all(
            0 <= value < math.inf for value in (*weights, self.share)
        ):
            raise ValueError(
                "a recipe needs weights and a share that are finite and not negative"
            )
        if self.max_epochs < 1:
            raise ValueError("max_epochs must be at least 1")


def _source_key() -> Column:
    """Return a non-null join key for ``source`` that sorts the null source last."""
    return F.coalesce(
        F.concat(F.lit("+"), F.col("source").cast("string")), F.lit("-")
    ).alias("source_key")


def _sampling_hash(config: MixConfig) -> Column:
    return F.xxhash64(F.lit(config.seed), "doc_id", "text").alias("draw")


def _join_sources(df: DataFrame, sources: MaterializedFrame) -> DataFrame:
    """Join ``df`` to ``sources``, broadcasting it if small and salting by ``draw`` otherwise.

    ``sources`` must have one row per source, with that source's row count in ``n_rows``.
    """
    if sources.is_small:
        return df.join(sources.for_join.drop("n_rows"), "source_key")
    source_hash = F.xxhash64("source_key").alias("source_hash")
    lookup = sources.frame.select("*", source_hash).withColumnRenamed(
        "source_key", "their_key"
    )
    joined = salted_join(
        df.select("*", source_hash),
        lookup.drop("n_rows"),
        ["source_hash"],
        lookup,
        by=["draw"],
    )
    return joined.where("source_key = their_key").drop("source_hash", "their_key")


def _assign_weights(sources: DataFrame, config: MixConfig) -> DataFrame:
    if isinstance(config.weights, Mapping):
        keys = F.lit(
            ["-" if source is None else f"+{source}" for source in config.weights]
        )
        weight_map = F.map_from_arrays(
            keys, F.lit([float(weight) for weight in config.weights.values()])
        )
        return sources.withColumn(
            "weight", F.coalesce(weight_map[F.col("source_key")], F.lit(0.0))
        )
    weight_array = F.lit([float(weight) for weight in config.weights])
    ranked = prefix_sums(sources, F.lit(1), ["source_key"])
    return ranked.withColumn(
        "weight", weight_array[F.col("before") % len(config.weights)]
    ).drop("before")


def _compute_source_targets(sizes: DataFrame, config: MixConfig) -> MaterializedFrame:
    """Compute each source's size and target, raising the words per unit weight until no more sources hit their cap."""
    totals = sizes.groupBy("source_key").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_rows")
    )
    sources = materialize_with_stats(
        _assign_weights(totals, config), n_words="sum(source_size)"
    )
    total_budget = config.share * (sources.figures["n_words"] or 0)
    max_words = F.col("source_size") * config.max_epochs
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > max_words
        capped_words, uncapped_weight = sources.frame.agg(
            F.sum(F.when(is_capped, max_words).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (total_budget - capped_words) / uncapped_weight <= words_per_weight
        ):
            break
        words_per_weight = (total_budget - capped_words) / uncapped_weight
    target = F.least(max_words.cast("double"), weight * words_per_weight).alias(
        "target"
    )
    return replace(
        sources,
        frame=sources.frame.select("source_key", "n_rows", "source_size", target),
    )


def _allocate_word_budget(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Compute, per row, its source's full ``epochs`` and the word budget left for it in the partial epoch (``room``)."""
    projected = documents.select(
        "doc_id",
        _source_key(),
        _sampling_hash(config),
        word_count(F.col("text")).alias("size"),
    )
    sizes = materialize(projected.withColumn("serial", F.monotonically_increasing_id()))
    targets = _compute_source_targets(sizes, config)
    budgets = targets.frame.selectExpr(
        "*",
        "CAST(round(target) AS long) DIV greatest(source_size, 1) AS epochs",
        "CAST(round(target) AS long) % greatest(source_size, 1) AS remainder",
    )
    word_offsets = prefix_sums(
        sizes, F.col("size"), ["draw", "doc_id", "serial"], within=["source_key"]
    )
    return _join_sources(word_offsets, replace(targets, frame=budgets)).withColumn(
        "room", F.expr("remainder - before")
    )


def plan_mix(documents: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Compute how many words to sample from each row, returning ``doc_id, size, source_size, target, taken``.

    For each source, ``taken`` sums to ``target`` rounded to a whole word. The result is deterministic.
    Null and blank texts have size 0 and contribute nothing. A null source is treated as its own source.
    Duplicate rows and rows with null ids are each counted. Other columns are ignored, and empty input
    produces empty output. Task memory scales with the longest text.
    """
    taken_expr = "epochs * size + least(size, greatest(room, 0)) AS taken"
    return _allocate_word_budget(documents, config).selectExpr(
        "doc_id", "size", "source_size", "target", taken_expr
    )


def mix_sources(documents: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Build the mix described by ``plan_mix``, emitting each row with all its columns once per epoch that includes it.

    At most one row per source is truncated, after the word that exhausts the budget. Rows without words
    are dropped. If the cutoff falls among rows with the same id and text, one of them is used in place
    of the others in the partial epoch.
    """
    allocations = materialize(
        _allocate_word_budget(documents, config).where("size > 0")
    )
    cutoff_hash = F.max(F.when(F.col("room") > 0, F.col("draw"))).alias("cut")
    cutoffs = materialize_with_stats(
        allocations.groupBy("source_key", "epochs").agg(
            cutoff_hash, F.count("*").alias("n_rows")
        )
    )

    non_blank = documents.where(has_word(F.col("text")))
    joined = _join_sources(
        non_blank.select(
            F.struct("*").alias("row"), _source_key(), _sampling_hash(config)
        ),
        cutoffs,
    )
    n_copies = F.expr("CAST(epochs + IF(draw < cut, 1, 0) AS int)")
    full_copies = joined.select(
        "row", F.explode(F.array_repeat(F.lit(0), n_copies))
    ).select("row.*")

    cutoff_allocations = _join_sources(allocations.drop("epochs"), cutoffs).where(
        "draw = cut AND room > 0"
    )
    cutoff_rows = (
        joined.where("draw = cut")
        .groupBy("source_key")
        .agg(F.first("row").alias("row"))
    )
    words = F.split("row.text", WORD_END)
    truncated_text = F.array_join(F.slice(words, 1, F.col("room").cast("int")), "")
    text = F.when(F.col("room") < F.col("size"), truncated_text).otherwise(
        F.col("row.text")
    )
    cutoff_copies = cutoff_rows.join(cutoff_allocations, "source_key").select(
        F.col("row").withField("text", text).alias("row")
    )
    return full_copies.union(cutoff_copies.select("row.*"))
