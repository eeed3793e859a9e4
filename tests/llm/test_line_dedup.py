"""Tests that winnowing removes exactly the same lines as brute-force deduplication."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from millgain.llm.line_dedup import WinnowingConfig, delete_repeated_runs
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_null_safe,
    random_text,
    collect_sorted,
    split_words,
    with_conflicting_columns,
)


def brute_force_deduplicate(texts: list[str], config: WinnowingConfig) -> list[str]:
    """Deduplicate by comparing each run of lines with all runs that start earlier. Assumes no blank lines."""
    seen, results = set(), []
    for text in texts:
        lines, duplicate_indices = text.split("\n"), set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:end])
                n_words = len(split_words(" ".join(run)))
                if run in seen and (
                    len(run) >= config.min_lines or n_words >= config.min_words
                ):
                    duplicate_indices.update(range(start, end))
                seen.add(run)
        results.append(
            "\n".join(
                line for i, line in enumerate(lines) if i not in duplicate_indices
            )
        )
    return results


@pytest.mark.parametrize(
    "winnowing", [WinnowingConfig(), WinnowingConfig(5, 70), WinnowingConfig(1, 50)]
)
def test_matches_brute_force_deduplication(spark, winnowing):
    rng = random.Random(1)
    line_pool = [
        random_text(rng, size)
        for size in (1, 2, 3, 5, 8, 13, 21, 24, 26, 34, 49, 50, 80)
    ]

    def generate_line() -> str:
        return rng.choice(line_pool) if rng.random() < 0.8 else random_text(rng, 6)

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 14)))
        for _ in range(400)
    ]
    result = delete_repeated_runs(
        documents(spark, reversed(list(enumerate(texts)))), winnowing
    )
    assert collect_sorted(result, "doc_id", "text") == sort_null_safe(
        enumerate(brute_force_deduplicate(texts, winnowing))
    )


def test_fingerprints_have_expected_density_and_cover_every_window():
    text = "\n".join(f"line {i}" for i in range(5_000))
    selected = (
        WinnowingConfig(min_lines=9).outline(pa.array([text]))[0]["selected"].as_py()
    )
    assert len(selected) == pytest.approx(5_000 * 2 / 10, rel=0.1)
    assert (
        max(b - a for a, b in zip([-1, *selected], [*selected, 5_000], strict=True))
        <= 9
    )


def test_matching_ignores_blank_lines_and_surrounding_whitespace(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "new\n\n a\r\n\nb\t\nc\nd\n\nend\n"),
        (3, "a\nb\nown"),
    ]
    result = {
        row.doc_id: row
        for row in delete_repeated_runs(documents(spark, rows)).collect()
    }
    assert tuple(result[2]) == (2, "new\n\n\nend\n", 4, [(2, 6)])
    assert [tuple(result[doc_id]) for doc_id in (1, 3)] == [
        (*rows[0], 0, []),
        (*rows[2], 0, []),
    ]


def test_handles_edge_cases(spark):
    long_text = "\n".join(f"line {i}" for i in range(60_000))
    unchanged_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "a\nb\nc"),
        (20, "a\nb\nc"),
        (21, long_text),
        (None, None),
    ]
    df = documents(
        spark, [*unchanged_rows, (None, "a\nb\nc\nd"), (22, f"{long_text}\nlast")]
    )
    result = delete_repeated_runs(
        with_conflicting_columns(df, "runs", "removed", "outline")
    )
    expected = [*unchanged_rows, (None, "d"), (22, "last")]
    assert collect_sorted(result, "doc_id", "text", "runs", "key_id") == sort_null_safe(
        (*row, "mine", "mine") for row in expected
    )


def test_deduplicates_across_texts_with_same_doc_id(spark):
    result = delete_repeated_runs(
        documents(spark, [(1, "a\nb\nc\nx"), (1, "y\na\nb\nc")])
    )
    assert collect_sorted(result, "n_lines_removed") == [(0,), (3,)]


def test_empty_input(spark):
    assert delete_repeated_runs(documents(spark, [])).collect() == []
