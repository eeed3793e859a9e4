"""Tests that language models match reference Kneser-Ney, identify known languages and reject unknown ones."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from millgain.llm import kneser_ney
from millgain.llm.language import (
    BASE_PROBABILITY,
    identify_languages,
    train_language_model,
    with_cross_entropies,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    random_text,
    collect_sorted,
    with_conflicting_columns,
)

LANG_COLUMN_DDL = ", lang string"

# Synthetic languages defined by their syllables. The first two share half of their syllables.
SYLLABLES_BY_LANGUAGE = {
    "aa": ("ba", "ke", "mi", "no"),
    "bb": ("ba", "ke", "ra", "sé"),
    "cc": ("ко", "ми", "да", "лу"),
}
UNKNOWN_LANGUAGE_SYLLABLES = ("xy", "wu", "ki", "qo")


def extract_ngrams(text: str, order: int) -> list[str]:
    padded = " " * (order - 1) + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [padded[start : start + order] for start in range(len(padded) - order + 1)]


def reference_cross_entropy(training_texts: list[str], text: str, order: int) -> float:
    counts = {
        order: Counter(
            ngram
            for sample in training_texts
            for ngram in extract_ngrams(sample, order)
        )
    }
    for k in range(order - 1, 0, -1):
        counts[k] = Counter(ngram[1:] for ngram in counts[k + 1])

    def probability(ngram: str) -> float:
        if not ngram:
            return BASE_PROBABILITY
        order_counts = counts[len(ngram)]
        lower_order_prob = probability(ngram[1:])
        context_counts = [
            n for other, n in order_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return lower_order_prob
        n1, n2 = (1 + list(order_counts.values()).count(n) for n in (1, 2))
        discount = n1 / (n1 + 2 * n2)
        return (
            max(order_counts[ngram] - discount, 0)
            + discount * len(context_counts) * lower_order_prob
        ) / sum(context_counts)

    ngrams = extract_ngrams(text, order)
    return -sum(math.log(probability(ngram)) for ngram in ngrams) / len(ngrams)


def generate_labeled_rows(rng: random.Random, count: int) -> list[tuple]:
    languages = [rng.choice(list(SYLLABLES_BY_LANGUAGE)) for _ in range(count)]
    return [
        (
            doc_id,
            random_text(rng, rng.randint(4, 80), SYLLABLES_BY_LANGUAGE[lang]),
            lang,
        )
        for doc_id, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    ignored_rows = [
        (None, None, "dd"),
        (1, "1234", "dd"),
        (2, random_text(random.Random(0), 500, UNKNOWN_LANGUAGE_SYLLABLES), None),
    ]
    rows = generate_labeled_rows(random.Random(1), 3_000) + ignored_rows
    return train_language_model(
        with_conflicting_columns(
            documents(spark, rows, LANG_COLUMN_DDL), "spare", "gram"
        )
    )


@pytest.mark.parametrize("n_more_languages", [0, 97])
def test_matches_reference_cross_entropy_without_shuffle(
    spark, monkeypatch, n_more_languages
):
    monkeypatch.setattr(kneser_ney, "ENTRIES_PER_TASK", 5_000)
    rng = random.Random(2)
    rows = [
        *generate_labeled_rows(rng, 12),
        (20, "Rare quirks, zebra", "aa"),
        (21, "ба", "cc"),
    ]
    rows += [
        (n, random_text(rng, 9, rng.sample(SYLLABLES, 3)), f"é{n}")
        for n in range(n_more_languages)
    ]
    texts = ["Bake, no mi?", "rasé rasé 12 kemi", "коми unseen", "quirk", "quirk"]
    small_model = train_language_model(documents(spark, rows, LANG_COLUMN_DDL))
    df = with_conflicting_columns(documents(spark, enumerate(texts)), "digest", "more")
    plan = (
        identify_languages(df, small_model)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        len(small_model.languages) == 3 + n_more_languages
        and "Exchange" not in plan
        and plan.count("EvalPython") == 1
    )
    result = with_cross_entropies(df, small_model.table, "fit").collect()
    assert len(result) == len(texts)
    for row in result:
        training_sets = (
            [text for _, text, lang in rows if lang == language]
            for language in small_model.languages
        )
        expected = [
            reference_cross_entropy(training_texts, row.text, 4)
            for training_texts in training_sets
        ]
        assert (
            row.fit.entropies == pytest.approx(expected, rel=1e-9)
            and row.more == "mine"
        )


def test_model_trained_on_fifty_texts_rejects_unknown_language(spark):
    rng = random.Random(5)
    known_texts, unknown_texts = (
        [random_text(rng, size, syllables) for size in range(10, 60)]
        for syllables in (SYLLABLES_BY_LANGUAGE["aa"], UNKNOWN_LANGUAGE_SYLLABLES)
    )
    small_model = train_language_model(
        documents(spark, [(0, text, "aa") for text in known_texts], LANG_COLUMN_DDL)
    )
    rows = [
        (0, random_text(rng, size, SYLLABLES_BY_LANGUAGE["aa"]))
        for size in range(10, 110)
    ] + [(1, text) for text in unknown_texts]
    result = identify_languages(documents(spark, rows), small_model).collect()
    rejected_counts = Counter(row.doc_id for row in result if row.rejected)
    assert rejected_counts[1] == len(unknown_texts) and rejected_counts[0] <= 15


def test_identifies_held_out_texts_with_low_rejection_rate(spark, model):
    result = identify_languages(
        documents(
            spark, generate_labeled_rows(random.Random(3), 1_000), LANG_COLUMN_DDL
        ),
        model,
    ).collect()
    assert sum(row.nearest == row.lang for row in result) >= 990
    assert 1 <= sum(row.rejected for row in result) <= 40
    assert all(
        row.language == ("und" if row.rejected else row.nearest)
        and 1 / 3 <= row.score <= 1
        for row in result
    )


def test_rejects_unknown_language(spark, model):
    rows = [
        (size, random_text(random.Random(size), size, UNKNOWN_LANGUAGE_SYLLABLES))
        for size in range(3, 60)
    ]
    assert set(
        collect_sorted(
            identify_languages(documents(spark, rows), model), "language", "rejected"
        )
    ) == {("und", True)}


def test_handles_edge_cases_and_long_mixed_language_text(spark, model):
    rng = random.Random(4)
    long_text = f"{random_text(rng, 20_000, SYLLABLES_BY_LANGUAGE['aa'])} {random_text(rng, 130_000, SYLLABLES_BY_LANGUAGE['cc'])}"
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "12 \u0301 😀"]),
        (None, long_text),
        (30, "mino"),
        (30, "mino"),
    ]
    result = identify_languages(
        with_conflicting_columns(documents(spark, rows), "fit", "score", "lang"), model
    ).collect()
    assert len(result) == len(rows) and {row.fit for row in result} == {"mine"}
    for row in result:
        has_letter = any(character.isalpha() for character in row.text or "")
        assert (
            row.nearest in SYLLABLES_BY_LANGUAGE
            if has_letter
            else (row.nearest, row.score, row.rejected) == ("und", 0, True)
        )
    assert [row.nearest for row in result if row.doc_id is None] == ["cc"]


def test_breaks_language_ties_alphabetically(spark):
    df = documents(
        spark, [(1, "same words", "zz"), (2, "same words", "aa")], LANG_COLUMN_DDL
    )
    assert (
        collect_sorted(
            identify_languages(df, train_language_model(df)), "language", "score"
        )
        == [("aa", 0.5)] * 2
    )


def test_empty_training_set(spark):
    empty_model = train_language_model(documents(spark, [], LANG_COLUMN_DDL))
    assert identify_languages(documents(spark, []), empty_model).collect() == []
    assert collect_sorted(
        identify_languages(documents(spark, [(1, "words")]), empty_model),
        "nearest",
        "score",
    ) == [("und", 0)]
