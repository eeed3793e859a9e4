"""Language identification using the character n-gram models from ``kneser_ney``.

The models are trained on all labelled texts. Each text is assigned the language with the lowest
per-character cross-entropy, and is rejected if that exceeds a threshold calibrated on the language's
held-out texts. The models are distributed to the executors as memory-mapped files of sorted hashes, so
scoring takes a single pass with no shuffle, regardless of the number of languages.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millgain.llm.kneser_ney import (
    BASE_PROBABILITY,
    LOOKUP_TYPE,
    MODEL_KEY,
    WeightTable,
    count_ngrams,
    build_weight_tables,
)
from millgain.llm.support.frames import unique_column_name, with_struct_fields
from millgain.llm.support.texts import block_udf
from millgain.sources.workspace import materialize

UNDETERMINED = "und"

# Text length at which topic and sampling noise contribute equally to the variance of the cross-entropy.
NOISY_LENGTH = 500
TEMPERATURES = (1.0, 1.5, 2.0, 3.0, 5.0, 8.0, 13.0)


@dataclass(frozen=True)
class LanguageModel:
    """Character models for a set of ``languages``, with their calibration parameters.

    ``typical`` is the median cross-entropy of each language's held-out texts. ``tolerance`` is the
    length-adjusted excess over that median above which a text is rejected.
    """

    languages: list[str]
    table: WeightTable
    typical: list[float]
    tolerance: list[float]
    temperature: float = 1.0


def with_cross_entropies(
    documents: DataFrame, table: WeightTable, output_col: str
) -> DataFrame:
    """Add a struct with the scored character count (``n_chars``) and per-language ``entropies`` in nats per character."""
    scored = documents.withColumn(
        output_col, block_udf(table.look_up, LOOKUP_TYPE)("text")
    )
    n_chars = F.col(output_col)["n_chars"]
    entropies = F.transform(
        F.col(output_col)["sums"],
        lambda x: -math.log(BASE_PROBABILITY) - F.try_divide(x, n_chars),
    )
    return scored.withColumn(
        output_col, F.struct(n_chars.alias("n_chars"), entropies.alias("entropies"))
    )


def _excess_entropy(entropy: Column, baseline: Column, n_chars: Column) -> Column:
    return (entropy - baseline) / F.sqrt(1 + F.try_divide(F.lit(NOISY_LENGTH), n_chars))


def _posterior(scores: Column, entropy: Column, temperature: float) -> Column:
    """Return the posterior probability of the language with this cross-entropy, assuming a uniform prior."""
    odds = F.transform(
        scores["entropies"],
        lambda other: F.exp((entropy - other) * scores["n_chars"] / temperature),
    )
    return F.try_divide(
        F.lit(1.0), F.aggregate(odds, F.lit(0.0), lambda acc, x: acc + x)
    )


def _pooled_rejection_threshold(
    quantile: float, stddev: float, dof: int, rejection_rate: float
) -> float:
    """Return the rejection threshold pooled across languages.

    A small sample underestimates the tail quantile, so an approximate Student's t correction is added.
    """
    if dof < 1:
        return math.inf
    return quantile + stddev * NormalDist().inv_cdf(1 - rejection_rate) ** 3 / dof


def _calibrate(
    holdout: DataFrame,
    languages: list[str],
    trial_table: WeightTable,
    rejection_rate: float,
) -> dict:
    """Fit the rejection thresholds and the temperature on texts held out from the trial models."""
    lang_array = F.lit(languages).cast("array<string>")
    scored = (
        with_cross_entropies(holdout, trial_table, "fit")
        .select("lang", "fit")
        .where("fit.n_chars > 0")
    )
    label_entropy = F.element_at(
        "fit.entropies", F.array_position(lang_array, F.col("lang")).cast("int")
    )
    # A language whose texts were all held out has no trial model to score them with.
    trial_langs = [
        lang
        for lang, extent in zip(languages, trial_table.extents, strict=True)
        if extent.stop > extent.start
    ]
    holdout_scores = materialize(
        scored.where(F.col("lang").isin(trial_langs)).withColumn("own", label_entropy)
    )

    squared_errors = [
        F.sum((1 - _posterior(F.col("fit"), F.col("own"), t)) ** 2)
        for t in TEMPERATURES
    ]
    lang_stats = (
        holdout_scores.groupBy("lang")
        .agg(F.approx_percentile("own", 0.5), F.array(squared_errors))
        .collect()
    )
    medians = {lang: median for lang, median, _ in lang_stats}
    baselines = [
        medians.get(lang, max(medians.values(), default=0.0)) for lang in languages
    ]
    total_errors = np.round(
        sum((np.array(row[-1]) for row in lang_stats), np.zeros(len(TEMPERATURES))), 9
    )

    baseline = F.map_from_arrays(lang_array, F.lit(baselines).cast("array<double>"))[
        F.col("lang")
    ]
    excesses = holdout_scores.select(
        "lang",
        _excess_entropy(F.col("own"), baseline, F.col("fit.n_chars")).alias("excess"),
    )
    tail_aggs = F.count("*"), F.approx_percentile("excess", 1 - rejection_rate)
    thresholds = {
        lang: (n, threshold)
        for lang, n, threshold in excesses.groupBy("lang").agg(*tail_aggs).collect()
    }
    n_total, quantile, stddev = excesses.agg(*tail_aggs, F.stddev("excess")).first()
    pooled = _pooled_rejection_threshold(
        quantile, stddev, n_total - len(medians), rejection_rate
    )
    n_pooled = 1 / rejection_rate
    lang_thresholds = (thresholds.get(lang, (0, 0.0)) for lang in languages)
    return {
        "typical": baselines,
        "tolerance": [
            (n * threshold + n_pooled * pooled) / (n + n_pooled)
            for n, threshold in lang_thresholds
        ],
        "temperature": TEMPERATURES[total_errors.argmin()],
    }


def train_language_model(
    documents: DataFrame,
    order: int = 4,
    rejection_rate: float = 0.01,
    holdout_one_in: int = 8,
) -> LanguageModel:
    """Train a model for each ``lang`` on all its texts. Rows with a null ``lang`` or no letters are ignored.

    A trial model is also trained with one text in ``holdout_one_in`` held out, selected by hash so that
    duplicates fall in the same split. The held-out texts are used to set thresholds that reject
    ``rejection_rate`` of each language, and to calibrate the scores to the observed accuracy. Each
    language's threshold is shrunk towards the pooled threshold, more strongly the fewer texts it has.
    If no language has at least two held-out texts, the variance cannot be estimated and the thresholds
    reject nothing. Duplicate rows are counted each time they occur.
    """
    if order < 2 or not 0 < rejection_rate < 0.5:
        raise ValueError(
            "order must be at least 2, and rejected_share lie between 0 and 0.5"
        )
    is_holdout = (F.pmod(F.xxhash64("text"), holdout_one_in) == 0).alias("spare")
    texts = documents.where("lang IS NOT NULL").select(
        F.col("lang").cast("string"), is_holdout, "text"
    )
    trial_flags = F.expr("explode(IF(spare, array(false), array(false, true)))")
    partial_counts = count_ngrams(texts, order).withColumn("trial", trial_flags)
    counts = materialize(
        partial_counts.groupBy(*MODEL_KEY, "gram").agg(F.sum("n").alias("n"))
    )
    languages, final_table, trial_table = build_weight_tables(counts, order)
    return LanguageModel(
        languages,
        final_table,
        **_calibrate(texts.where("spare"), languages, trial_table, rejection_rate),
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict one language per document and add the result columns.

    ``nearest`` is the language with the lowest ``cross_entropy``, in nats per character, with ties broken
    by code point order. ``score`` is its posterior probability among the model's languages. ``language``
    equals ``nearest``, or ``und`` if the text is ``rejected`` for exceeding that language's threshold.

    If the text is null or has no letters, or the model has no languages, both language columns are ``und``
    and the row is rejected with a score of 0. Predictions depend only on the text, so null ids and
    duplicates need no special handling. Other columns are preserved unless they share a name with a
    result column. Empty input gives empty output. Task memory grows with the longest text.
    """
    scores_col = unique_column_name(documents, "fit")
    scores = F.col(scores_col)
    min_entropy = F.array_min(scores["entropies"])
    nearest_idx = (F.array_position(scores["entropies"], min_entropy) - 1).cast("int")

    def get_for_nearest(values: list, element_type: str) -> Column:
        return F.get(F.lit(values).cast(f"array<{element_type}>"), nearest_idx)

    nearest = F.coalesce(
        get_for_nearest(model.languages, "string"), F.lit(UNDETERMINED)
    )
    excess = _excess_entropy(
        min_entropy, get_for_nearest(model.typical, "double"), scores["n_chars"]
    )
    is_rejected = F.coalesce(
        excess > get_for_nearest(model.tolerance, "double"), F.lit(True)
    )
    prediction = F.struct(
        F.when(is_rejected, UNDETERMINED).otherwise(nearest).alias("language"),
        nearest.alias("nearest"),
        F.coalesce(
            _posterior(scores, min_entropy, model.temperature), F.lit(0.0)
        ).alias("score"),
        min_entropy.alias("cross_entropy"),
        is_rejected.alias("rejected"),
    )
    return with_struct_fields(
        with_cross_entropies(documents, model.table, scores_col), prediction
    ).drop(scores_col)
