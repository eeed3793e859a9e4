"""Toxicity scoring with a bag-of-subwords classifier.

Each word contributes itself and its space-padded character n-grams. These subwords are hashed into
buckets, each with an embedding. A text is represented by the mean of its subword embeddings, and a
linear softmax layer maps that mean to a toxicity probability. The embeddings and softmax layer are
trained jointly, so unseen misspellings are scored through the n-grams they share with known insults.

Sampling and scoring run on Spark. Only training, on a bounded sample, runs in a single process.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millgain.llm.subword_bags import (
    N_BUCKETS,
    NO_SUBWORD,
    SubwordBags,
    Objective,
    prior_variances,
    softmax,
    hash_subwords,
)
from millgain.llm.support.frames import unique_column_name
from millgain.llm.support.texts import block_udf
from millgain.operators.joins import materialize_with_stats
from millgain.sources.workspace import materialize

# The sample is bounded, so its task count is based on its size rather than the corpus's partition count.
SAMPLE_BYTES_PER_TASK = 3 * 2**20


@dataclass(frozen=True)
class Training:
    """Training hyperparameters and sample limits.

    Training uses at most ``max_rows`` labelled texts and ``max_bytes`` in total, with each limit split
    evenly between the classes. Texts are sampled by hash and reweighted to the true class proportions.
    Every subword in the sample is trained.

    Two forms of regularization prevent overfitting on a few hundred labels. Embeddings are shrunk toward
    zero more strongly the less their subword's frequency differs between classes, with ``sharpness`` as the
    exponent. In each step, a ``typo_rate`` fraction of words also drop the subwords covering one of their
    letters, so predictions cannot depend on an exact spelling.
    """

    max_rows: int = 10_000
    max_bytes: int = 32 * 2**20
    dimension: int = 4
    steps: int = 60
    learning_rate: float = 2.0
    weight_decay: float = 1e-9
    sharpness: float = 1.3
    typo_rate: float = 0.75
    seed: int = 0


def _predict_probabilities(
    log_odds: np.ndarray, bias: np.ndarray, texts: pa.Array
) -> pa.Array:
    totals = np.zeros(len(texts))
    counts = np.zeros(len(texts), np.int64)
    for buckets in hash_subwords(texts):
        totals += buckets.holding(log_odds.take(buckets.values)).sums(np.float64)
        counts += buckets.holding(buckets.values != NO_SUBWORD).sums(np.int64)
    return pa.array(
        softmax(bias + np.outer(totals / np.maximum(counts, 1), [0, 1]))[:, 1]
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A clean/toxic softmax classifier with ``embeddings`` for the ``buckets`` seen in training; others are zero."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @cached_property
    def log_odds(self) -> np.ndarray:
        """Per-bucket log-odds. Projecting onto the softmax weights is linear, so it can precede averaging."""
        table = np.zeros(N_BUCKETS, np.float32)
        table[self.buckets] = self.embeddings @ (
            self.weights[:, 1] - self.weights[:, 0]
        )
        return table

    def scores(self, texts: pa.Array) -> pa.Array:
        return _predict_probabilities(self.log_odds, self.bias, texts)


def _draw_sample(
    documents: DataFrame, labels: DataFrame, config: Training
) -> tuple[DataFrame, np.ndarray]:
    """Return a stratified ``(text, toxic)`` sample and the total number of labelled documents per class."""
    valid_labels = labels.where("toxic IS NOT NULL").join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).cast("int").alias("toxic")
    )
    labelled = materialize_with_stats(doc_labels, n_toxic="count_if(toxic = 1)")
    n_toxic = labelled.figures["n_toxic"]

    def sample_class(df: DataFrame, label: int) -> DataFrame:
        return (
            df.where(F.col("toxic") == label)
            .orderBy("draw")
            .limit(config.max_rows // 2)
        )

    hashed = labelled.frame.withColumn("draw", F.xxhash64(F.lit(config.seed), "doc_id"))
    sampled_labels = F.broadcast(
        materialize(sample_class(hashed, 0).union(sample_class(hashed, 1)).drop("draw"))
    )
    n_tasks = 1 + config.max_bytes // SAMPLE_BYTES_PER_TASK
    texts = (
        documents.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .distinct()
        .coalesce(n_tasks)
    )
    candidates = materialize(
        texts.withColumn("draw", F.xxhash64(F.lit(config.seed), "doc_id", "text"))
    )

    sizes = candidates.selectExpr(
        "toxic", "draw", "zeroifnull(octet_length(text)) AS size"
    )
    selected_hashes = []
    for label in (0, 1):
        remaining_bytes = config.max_bytes // 2
        for _, row_hash, size in sample_class(sizes, label).collect():
            if size <= remaining_bytes:
                remaining_bytes -= size
                selected_hashes.append(row_hash)
    sample_keys = documents.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(selected_hashes, pa.int64())})
    )
    sample = candidates.join(F.broadcast(sample_keys), "draw").select("text", "toxic")
    return sample, np.array([labelled.n_rows - n_toxic, n_toxic])


def fit(
    texts: pa.ChunkedArray, labels: np.ndarray, priors: np.ndarray, config: Training
) -> ToxicityModel:
    """Jointly train the embeddings and softmax layer in memory. ``priors`` are the true class proportions."""
    bags = SubwordBags(texts)
    rng = np.random.default_rng(config.seed)
    buckets, variances = prior_variances(bags, labels, config.sharpness)
    sample_weights = (priors / np.maximum(np.bincount(labels, minlength=2), 1))[labels]
    embeddings = np.zeros((len(buckets), config.dimension), np.float32)
    parameters = [
        embeddings,
        rng.standard_normal((config.dimension, 2), np.float32),
        np.log(priors),
    ]
    learning_rates = np.linspace(config.learning_rate, 0, config.steps, endpoint=False)
    typos = (bags.random_typos(config.typo_rate, rng) for _ in learning_rates)
    Objective(
        bags, labels, sample_weights, buckets, variances, config.weight_decay
    ).descend(parameters, learning_rates, typos)
    return ToxicityModel(buckets, *parameters)


def train_toxicity(
    documents: DataFrame, labels: DataFrame, config: Training = Training()
) -> ToxicityModel:
    """Train a model using only ``labels`` (``doc_id, toxic``) and the text of the matching documents.

    Null labels, null IDs and labels with no matching document are ignored. Documents with conflicting
    labels are treated as toxic, and duplicate rows count once. With only one class or no labels, the
    model returns a constant score, which exceeds 0.5 only if all labels are toxic.
    """
    sample, class_counts = _draw_sample(documents, labels, config)
    smoothed_counts = class_counts + [1, 0.5]
    examples = (
        sample.where(F.lit(bool(class_counts.all())))
        .orderBy(F.xxhash64("text", "toxic"))
        .toArrow()
    )
    return fit(
        examples["text"],
        examples["toxic"].to_numpy(),
        smoothed_counts / smoothed_counts.sum(),
        config,
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add ``output_col`` with the probability, from 0 to 1, that the text as a whole is toxic.

    Scores depend only on the text, so null IDs and duplicate rows need no special handling. Null texts
    and texts with no letters or digits have a zero mean embedding and score as the softmax of the bias.
    An existing column with the same name is replaced; others are preserved. Empty input gives empty
    output. Task memory scales with the longest text.
    """
    broadcast_params = documents.sparkSession.sparkContext.broadcast(
        (model.log_odds, model.bias)
    )
    return documents.withColumn(
        output_col,
        block_udf(
            lambda texts: _predict_probabilities(*broadcast_params.value, texts),
            "double",
        )("text"),
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving the input columns."""
    score_col = unique_column_name(documents, "score")
    return (
        score_toxicity(documents, model, score_col)
        .where(F.col(score_col) < threshold)
        .drop(score_col)
    )
