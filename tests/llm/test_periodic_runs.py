"""Tests that merging suffix classes finds the same runs as a brute-force search over all periods and offsets."""

from __future__ import annotations

import random
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millgain.llm import suffix_classes
from millgain.llm.periodic_runs import (
    PeriodicRunDetector,
    find_periodic_runs,
    most_repeated_run,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    split_words,
    with_conflicting_columns,
)


def brute_force_runs(
    words: list[str], detector: PeriodicRunDetector = PeriodicRunDetector()
) -> list[tuple[int, int, int]]:
    period_by_span: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // detector.min_repeats + 1):
        start = 0
        for is_match, group in groupby(
            left == right for left, right in zip(words, words[period:], strict=False)
        ):
            count = len(list(group))
            if is_match and count + period >= max(
                detector.min_words, detector.min_repeats * period
            ):
                period_by_span.setdefault((start, count + period), period)
            start += count
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def remove_repeated_words(
    words: list[str], runs: list[tuple[int, int, int]]
) -> list[str]:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped_indices]


def assert_matches_brute_force(texts: list[str], detector: PeriodicRunDetector) -> None:
    for text, result in zip(
        texts, detector.examine(pa.array(texts)).to_pylist(), strict=True
    ):
        words = split_words(text)
        runs = brute_force_runs(words, detector)
        assert [tuple(run.values()) for run in result["runs"]] == runs
        assert split_words(result["collapsed"] or text) == remove_repeated_words(
            words, runs
        )
        assert result["n_words_dropped"] == len(words) - len(
            remove_repeated_words(words, runs)
        )


REPETITIVE_WORD_LISTS = st.recursive(
    st.lists(st.sampled_from(["a", "b", "A", "é"]), max_size=5),
    lambda inner: st.builds(
        lambda prefix, pattern, suffix, n: prefix + pattern * n + suffix,
        inner,
        inner,
        inner,
        st.integers(1, 6),
    ),
    max_leaves=12,
)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(REPETITIVE_WORD_LISTS, min_size=1, max_size=3),
    st.sampled_from(
        [PeriodicRunDetector(), PeriodicRunDetector(2, 2), PeriodicRunDetector(7, 4)]
    ),
)
def test_nested_and_overlapping_runs(word_lists, detector):
    assert_matches_brute_force(
        [" ".join(words[:600]) for words in word_lists + word_lists[:1]], detector
    )


@pytest.mark.parametrize("rule", [PeriodicRunDetector(), PeriodicRunDetector(2, 2)])
def test_fibonacci_word_with_small_chunk_size(monkeypatch, rule):
    monkeypatch.setattr(suffix_classes, "CHUNK_POSITIONS", 3)
    previous, current = "a", "ab"
    while len(current) < 900:
        previous, current = current, current + previous
    assert_matches_brute_force(
        [" ".join(current), " ".join("a" * 40 + "b" + "a" * 90 + "b" + "a" * 40)], rule
    )


def test_min_words_and_min_repeats_boundaries():
    ten_words = list("abcdefghij")
    texts = [
        " ".join(words)
        for words in (
            ["a"] * 23,
            ["a"] * 24,
            (ten_words * 3)[:-1],
            ten_words * 3,
            ten_words[:8] * 3,
        )
    ]
    actual = PeriodicRunDetector().examine(pa.array(texts)).field("runs").to_pylist()
    expected = [[], [(0, 24, 1)], [], [(0, 30, 10)], [(0, 24, 8)]]
    assert [[tuple(run.values()) for run in runs] for runs in actual] == expected


def test_handles_edge_cases_and_very_long_runs(spark):
    pattern = random_text(random.Random(1), 50_000)
    expected_by_text = {
        " Say:\n" + "ha  ho\t" * 12 + "\nend ": (" Say:\nha  ho\t\nend ", (1, 24, 2)),
        "x y " * 12 + "p q r " * 12: ("x y p q r ", (0, 24, 2)),
        f"{pattern} {pattern} {pattern}": (pattern, (0, 150_000, 50_000)),
        "a " * 100_000 + "b" + " a" * 100_001: ("a b a", (100_001, 100_001, 1)),
    }
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((None, text) for text in expected_by_text),
        *[(20, next(iter(expected_by_text)))] * 2,
    ]
    runs_df = find_periodic_runs(
        with_conflicting_columns(documents(spark, rows), "runs", "collapsed")
    )
    result = runs_df.withColumn("top", most_repeated_run()).collect()
    assert len(result) == len(rows) and {row.result for row in result} == {"mine"}
    for row in result:
        assert (row.collapsed, row.top) == expected_by_text.get(
            row.text, (row.text, None)
        )


def test_empty_input(spark):
    assert find_periodic_runs(documents(spark, [])).collect() == []
