"""Test that hits, spans and item IDs match a brute-force n-gram comparison for any benchmark size."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from millgain.llm import decontamination
from millgain.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_null_safe,
    random_text,
    collect_sorted,
    with_conflicting_columns,
)

# A synthetic benchmark question.
QUESTION = "Which of the 13 mills grinds the most ore, and WHY does it?"


def items(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string")


def normalized_words(text: str | None) -> tuple[str, ...]:
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def brute_force_matches(
    text: str | None, benchmark: list[tuple]
) -> tuple[list[int], list[str]]:
    words = normalized_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in benchmark:
        item_words = normalized_words(item_text)
        ngram_size = min(len(item_words), 10)
        ngrams = {
            item_words[start : start + ngram_size]
            for start in range(len(item_words) - ngram_size + 1)
        } - {()}
        for start in range(len(words)):
            if words[start : start + ngram_size] in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                item_ids.add(item_id)
    return sorted(hit_positions), sorted(map(str, item_ids - {None}))


@pytest.fixture(scope="module")
def corpus() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(1)
    long_items = [random_text(rng, size) for size in (9, 10, 11, 30, 60)]
    short_items = [
        "İSTANBUL",
        "two, words",
        "ÉA",
        "la " * 12,
        f"{long_items[3]} bake",
        *EDGE_CASE_TEXTS[:4],
    ]
    benchmark = [
        *enumerate([QUESTION, *long_items, *short_items], start=5),
        (5, "it s quoted"),
        (None, "1234"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "éa istanbul",
        "Éa",
        "la " * 500,
        f"{random_text(rng, 150_000)} {QUESTION.upper()}",
    ]
    for _ in range(150):
        parts = [
            rng.choice(long_items).split()[rng.randint(0, 2) :][: rng.randint(8, 40)]
        ]
        parts += [
            random_text(rng, rng.randint(0, 2)).split(),
            rng.choice(long_items).split()[:10],
        ]
        texts.append(
            rng.choice([" ", ", ", "_\n"]).join(
                word.title() for part in parts for word in part
            )
        )
    rows = [
        *enumerate(texts),
        (None, QUESTION),
        (None, "clean"),
        (0, QUESTION),
        *[(900, QUESTION)] * 60,
    ]
    return rows, benchmark + benchmark[:2]


def assert_equals_brute_force(spark, rows: list[tuple], benchmark: list[tuple]) -> None:
    df = with_conflicting_columns(
        documents(spark, rows), "spans", "n_hit", "words", "hash", "found", "item_id"
    )
    result = find_contamination(
        df, with_conflicting_columns(items(spark, benchmark), "gram", "doc_id")
    ).collect()
    assert sort_null_safe(row[:2] for row in result) == sort_null_safe(rows)
    for row in result:
        hit_positions, item_ids = brute_force_matches(row.text, benchmark)
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(normalized_words(row.text)),
            len(hit_positions),
            item_ids,
        )
        assert [
            pos for start, end in row.spans for pos in range(start, end)
        ] == hit_positions
        assert not {span.start for span in row.spans} & {span.end for span in row.spans}
        assert row.found == row.words == row.key_id == "mine"


def test_matches_brute_force(spark, corpus):
    assert_equals_brute_force(spark, *corpus)


def test_removes_contaminated_documents_or_spans(spark, corpus):
    rows, benchmark = corpus
    df = with_conflicting_columns(documents(spark, rows), "spans", "cut")
    hits = {text: set(brute_force_matches(text, benchmark)[0]) for _, text in rows}
    clean_df = drop_contaminated(df, items(spark, benchmark))
    assert collect_sorted(clean_df, "doc_id", "text") == sort_null_safe(
        row for row in rows if not hits[row[1]]
    )

    edited_df = remove_contaminated_spans(
        df.withColumn("before", F.col("text")), items(spark, benchmark)
    )
    assert clean_df.columns == edited_df.columns[
        :-1
    ] == df.columns and edited_df.count() == len(rows)
    for row in edited_df.collect():
        expected = tuple(
            word
            for pos, word in enumerate(normalized_words(row.before))
            if pos not in hits[row.before]
        )
        assert (
            normalized_words(row.text) == expected
            and (hits[row.before] or row.text == row.before)
            and row.spans == "mine"
        )


def test_span_removal_preserves_surrounding_formatting(spark):
    df = documents(
        spark, [(1, f"  (Intro.)\n{QUESTION}\nThe END. {QUESTION}"), (2, QUESTION)]
    )
    edited_df = remove_contaminated_spans(df, items(spark, [(1, QUESTION)]))
    assert collect_sorted(edited_df) == [(1, "  (Intro.)\nThe END. "), (2, "")]


def test_ngram_lookup_uses_broadcast_joins_without_python_udfs(spark):
    ngrams = decontamination._build_benchmark_ngrams(items(spark, [(1, QUESTION)]), 10)
    plan = (
        decontamination._find_verified_hits(documents(spark, [(1, "a")]), ngrams)
        ._jdf.queryExecution()
        .executedPlan()
    )
    operators = re.findall(
        "Exchange hashpartitioning|BroadcastHashJoin|Generate|Python|Arrow",
        plan.toString(),
    )
    assert operators == [
        "BroadcastHashJoin",
        "Exchange hashpartitioning",
        "BroadcastHashJoin",
        "Generate",
        "Generate",
    ]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            documents(spark, []), items(spark, [(1, QUESTION)])
        ).collect()
        == []
    )
    result = find_contamination(documents(spark, [(1, "a b")]), items(spark, []))
    assert collect_sorted(result) == [(1, "a b", 2, 0, [], [])]
