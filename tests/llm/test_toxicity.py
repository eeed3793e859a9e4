"""Test that the toxicity classifier detects insults in held-out texts, including unseen spellings."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from millgain.llm import toxicity
from millgain.llm.subword_bags import (
    N_BUCKETS,
    NO_SUBWORD,
    SubwordBags,
    Objective,
    prior_variances,
    hash_subwords,
)
from millgain.llm.toxicity import Training, drop_toxic, score_toxicity, train_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_null_safe,
    random_text,
    collect_sorted,
    with_conflicting_columns,
    words,
)

# Synthetic insults and their misspellings.
INSULTS = ("gronkface", "blorthead", "snizzwit")
MISSPELLINGS = ("gronnkface", "BL0RTHEAD!", "snizzwitt")
DOUBLED_LETTER_INSULTS = tuple(word[:5] + word[4:] for word in INSULTS)
DROPPED_LETTER_INSULTS = tuple(word[:4] + word[5:] for word in INSULTS)


def generate_text(rng: random.Random, insults: tuple[str, ...]) -> str:
    tokens = words(rng, rng.randint(20, 150)) + rng.choices(insults or [""], k=3)
    return " ".join(rng.sample(tokens, len(tokens)))


def create_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, generate_text(rng, INSULTS * (doc_id % 8 == 0)))
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(400)]
    edge_case_rows = list(enumerate(EDGE_CASE_TEXTS * 3, start=400))
    edge_case_labels = [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
        *((doc_id, 0) for doc_id, _ in edge_case_rows),
    ]
    return documents(
        spark, [*rows, *edge_case_rows, rows[0], (None, "x")]
    ), create_labels_df(spark, labels + edge_case_labels)


@pytest.fixture(scope="module")
def model(corpus):
    return train_toxicity(
        with_conflicting_columns(corpus[0], "toxic", "draw"),
        with_conflicting_columns(corpus[1], "text"),
    )


@pytest.mark.parametrize(
    "insults",
    [(), INSULTS, MISSPELLINGS, DOUBLED_LETTER_INSULTS, DROPPED_LETTER_INSULTS],
)
def test_held_out_accuracy(model, insults):
    rng = random.Random(2)
    scores = model.scores(
        pa.array([generate_text(rng, insults) for _ in range(200)])
    ).to_numpy()
    assert np.mean((scores >= 0.5) == bool(insults)) >= 0.97


def test_score_is_softmax_of_mean_embedding(model):
    texts = pa.array(["a Gronk, " + "bake " * 40, "other"])
    buckets = np.concatenate([group[0] for group in hash_subwords(texts)])
    buckets = buckets[buckets != NO_SUBWORD]
    assert len(buckets) == (1 + 1) + (1 + 5 + 4 + 3 + 2) + 40 * (1 + 4 + 3 + 2 + 1)
    embeddings = dict(zip(model.buckets, model.embeddings, strict=True))
    mean = np.mean(
        [embeddings.get(bucket, np.zeros(len(model.weights))) for bucket in buckets],
        axis=0,
    )
    exp_logits = np.exp(mean @ model.weights + model.bias)
    assert model.scores(texts)[0].as_py() == pytest.approx(
        exp_logits[1] / exp_logits.sum(), rel=1e-4
    )


def get_subword_buckets(text: str) -> list[int]:
    return [
        bucket
        for group in hash_subwords(pa.array([text]))
        for bucket in group[0].tolist()
        if bucket != NO_SUBWORD
    ]


def test_subwords_match_naive_implementation():
    text = "A bake, BAKER's  rebake\nlänré 12 ab-ba a"
    tokens = re.findall(r"\w+", text.lower())
    subwords = [(word,) for word in tokens]
    subwords += [
        f" {word} "[i : i + n]
        for n in (3, 4, 5, 6)
        for word in tokens
        for i in range(len(word) + 3 - n)
    ]
    pairs = set(zip(subwords, get_subword_buckets(text), strict=True))
    assert (
        len(pairs)
        == len(set(subwords))
        == len(set(get_subword_buckets(text)))
        < len(subwords)
    )


def test_typo_drops_word_and_overlapping_ngrams():
    bucket_values = np.random.default_rng(0).random(N_BUCKETS)
    shared_buckets = set(get_subword_buckets("gronkface")) & set(
        get_subword_buckets("gronxface")
    )
    assert SubwordBags(pa.array(["gronkface"])).by_text(
        bucket_values, np.uint8([5])
    ) == pytest.approx(bucket_values[list(shared_buckets)].sum())


def test_gradients_match_finite_differences():
    texts = ["ba ke ba", "gronk ba", "mi", "gronk gronk no"]
    labels = np.array([0, 1, 0, 1])
    bags = SubwordBags(pa.array(texts))
    sample_weights = np.array([0.4, 0.1, 0.3, 0.2])
    rng = np.random.default_rng(1)
    buckets, _ = prior_variances(bags, labels, 1)
    variances = rng.uniform(0.1, 1, len(buckets))
    parameters = embeddings, weights, bias = [
        rng.normal(size=size) for size in ((len(buckets), 3), (3, 2), 2)
    ]
    embedding_indices = [
        np.searchsorted(buckets, get_subword_buckets(text)) for text in texts
    ]

    def compute_loss() -> float:
        total = (
            0.01 / 2 * ((embeddings**2 / variances[:, None]).sum() + (weights**2).sum())
        )
        for indices, label, weight in zip(
            embedding_indices, labels, sample_weights, strict=True
        ):
            exp_logits = np.exp(embeddings[indices].mean(axis=0) @ weights + bias)
            total -= weight * np.log(exp_logits[label] / exp_logits.sum())
        return total

    gradients = Objective(
        bags, labels, sample_weights, buckets, variances, 0.01
    ).gradients(parameters)
    for parameter, gradient in zip(parameters, gradients, strict=True):
        for index in np.ndindex(parameter.shape):
            base_loss = compute_loss()
            parameter[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            parameter[index] -= 1e-7


def test_small_training_set_generalizes_and_trains_all_subwords(spark):
    rng = random.Random(4)
    texts = [
        f"{random_text(rng, 12)} {INSULTS[doc_id % 3] * (doc_id % 2)}"
        for doc_id in range(124)
    ]
    small_model = train_toxicity(
        documents(spark, enumerate(texts[:24])),
        create_labels_df(spark, [(n, n % 2) for n in range(24)]),
    )
    is_correct = (small_model.scores(pa.array(texts)).to_numpy() >= 0.5) == np.arange(
        124
    ) % 2
    assert is_correct[:24].all() and is_correct[24:].mean() >= 0.85
    assert (
        set(small_model.buckets) == set(get_subword_buckets(" ".join(texts[:24])))
        and small_model.embeddings.any(axis=1).mean() > 0.99
    )


def test_sample_respects_row_and_byte_limits(corpus):
    sample_df, class_sizes = toxicity._draw_sample(
        *corpus, Training(max_rows=40, max_bytes=9_000)
    )
    n_rows, n_bytes = sample_df.selectExpr(
        "count(*)", "sum(octet_length(text))"
    ).first()
    assert class_sizes.tolist() == [374, 50] and 4 < n_rows <= 40 and n_bytes <= 9_000


def test_partitioning_does_not_change_the_model(corpus, model):
    assert np.array_equal(
        train_toxicity(corpus[0].repartition(5), corpus[1]).embeddings, model.embeddings
    )


def test_handles_edge_case_rows_and_insults_at_end_of_long_text(spark, model):
    long_text = random_text(random.Random(3), 150_000)
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "bake"),
        (9, long_text),
        (10, "bake"),
        (10, "bake"),
    ]
    toxic = [(11, long_text + " gronkface" * 9_000), (None, INSULTS[0])]
    df = with_conflicting_columns(documents(spark, clean + toxic), "score")
    assert collect_sorted(
        drop_toxic(df, model), "doc_id", "text", "score"
    ) == sort_null_safe((*row, "mine") for row in clean)
    assert all(
        0 <= score <= 1
        for (score,) in collect_sorted(score_toxicity(df, model), "score")
    )


@pytest.mark.parametrize(("labels", "n_kept"), [([], 2), ([(1, 0)], 2), ([(1, 1)], 0)])
def test_single_class_model_predicts_that_class_for_all_texts(spark, labels, n_kept):
    df = documents(spark, [(1, "some words"), (2, "others")])
    assert (
        drop_toxic(df, train_toxicity(df, create_labels_df(spark, labels))).count()
        == n_kept
    )


def test_empty_input_returns_no_rows(spark):
    df = documents(spark, [])
    assert (
        score_toxicity(df, train_toxicity(df, create_labels_df(spark, []))).collect()
        == []
    )
