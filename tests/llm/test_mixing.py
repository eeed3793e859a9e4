"""Tests that mixing meets each source's word budget exactly."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from millgain.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    collect_sorted,
    split_words,
    with_conflicting_columns,
)

SOURCE_COLUMN_DDL = ", source string"


def brute_force_targets(source_sizes: dict[str | None, int]) -> dict[str | None, float]:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = (sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 3 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * source_sizes[source]
            del weights[source]


def count_words_by(rows, key_index: int) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row[key_index]] += len(split_words(row[1]))
    return totals


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(7)
    sources = (
        ["hot"] * 12 + ["", "-", "B", "a", "é", "～", "😀", None] + ["a", None] * 2
    )
    texts = [random_text(rng, rng.randint(1, 60)) for _ in range(600)] + EDGE_CASE_TEXTS
    rows = [(doc_id, text, rng.choice(sources)) for doc_id, text in enumerate(texts)]
    return [*rows, (1_000, None, "wordless"), (1_001, "just three words", "tiny")]


def test_every_source_meets_target_word_count(spark, corpus):
    source_sizes = count_words_by(corpus, 2)
    targets = brute_force_targets(source_sizes)
    sampled_word_counts = Counter()
    plan = {
        row.doc_id: row
        for row in plan_mix(documents(spark, corpus, SOURCE_COLUMN_DDL)).collect()
    }
    assert len(plan) == len(corpus)
    for doc_id, text, source in corpus:
        row, n_words = plan[doc_id], len(split_words(text))
        assert (row["size"], row.source_size, row.target) == (
            n_words,
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        epochs = round(targets[source]) // max(source_sizes[source], 1)
        assert epochs * n_words <= row.taken <= min(epochs + 1, 3) * n_words
        sampled_word_counts[source] += row.taken
    assert all(
        abs(sampled_word_counts[source] - target) <= 0.5
        for source, target in targets.items()
    )


def test_handles_duplicate_rows_null_ids_long_texts_and_conflicting_columns(spark):
    rows = [(1, "one two three", "copies")] * 300 + [
        (None, random_text(random.Random(8), 99_100), None)
    ]
    df = with_conflicting_columns(
        documents(spark, [*rows, (2, "", "unnamed")], SOURCE_COLUMN_DDL),
        "size",
        "draw",
        "source_key",
        "cut",
    )
    config = MixConfig({"copies": 1_001, None: 248_999}, share=2.5)
    mixed_df = mix_sources(df, config)
    assert mixed_df.columns == df.columns
    assert count_words_by(mixed_df.collect(), 2) == {"copies": 1_001, None: 248_999}
    allocation_counts = Counter(collect_sorted(plan_mix(df, config), "doc_id", "taken"))
    assert allocation_counts == {
        (1, 6): 33,
        (1, 5): 1,
        (1, 3): 266,
        (None, 248_999): 1,
        (2, 0): 1,
    }


def test_mix_is_under_budget_when_all_sources_are_exhausted(spark):
    df = documents(spark, [(1, "a b", "x"), (2, "c", "y")], SOURCE_COLUMN_DDL)
    assert collect_sorted(plan_mix(df, MixConfig(share=10)), "target", "taken") == [
        (3.0, 3),
        (6.0, 6),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_empty_input_or_null_text(spark, rows):
    assert collect_sorted(plan_mix(documents(spark, rows, SOURCE_COLUMN_DDL))) == [
        (1, 0, 0, 0.0, 0)
    ] * len(rows)
    assert mix_sources(documents(spark, rows, SOURCE_COLUMN_DDL)).collect() == []
