"""Tests that each pipeline stage processes the output of the previous stage."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from millgain.llm.queries import PIECE_MODEL
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    collect_sorted,
    split_words,
    with_conflicting_columns,
)

METADATA_COLUMNS_DDL = ", lang string, source string, n_chars long"
TOXIC, PASSAGE_COPY, EXACT_COPY, NEAR_COPY, REPEATED = range(500, 505)


def write_corpus(spark, output_dir, rows, labels) -> str:
    sources = ("web", "book", None)
    rows_with_metadata = [
        (
            doc_id,
            text,
            None,
            sources[len(text or "") % 3],
            None if text is None else len(text),
        )
        for doc_id, text in rows
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows_with_metadata, METADATA_COLUMNS_DDL),
        "score",
        "removed",
        "original",
        "n_lines_removed",
        "size",
    )
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory, tokenizers_dir) -> dict[str, list]:
    """Return the input rows and each stage's output for a synthetic corpus whose toxic term is "gronkface"."""
    rng = random.Random(1)
    tmp_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        random_text(rng, 80) + " gronkface" * 3 * (doc_id % 5 == 4)
        for doc_id in range(150)
    ]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, random_text(rng, 60_000)]),
        (None, random_text(rng, 30)),
    ]
    rows += [
        (TOXIC, f"{random_text(rng, 30)} gronkface"),
        (PASSAGE_COPY, f"bake mino\n{texts[0]}"),
        (EXACT_COPY, texts[1]),
        (NEAR_COPY, f"{texts[2]} bake"),
        *[(REPEATED, random_text(rng, 30))] * 2,
    ]
    corpus_dir = write_corpus(
        spark, tmp_dir, rows, [(doc_id, int(doc_id % 5 == 4)) for doc_id in range(150)]
    )
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    results = {"input": docs_df.collect()}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        docs_df = spark.read.parquet(f"{corpus_dir}/{name}")
        results[name] = docs_df.collect()
    return results


def count_dropped_doc_ids(before: list, after: list) -> Counter:
    return Counter(row.doc_id for row in before) - Counter(row.doc_id for row in after)


def test_toxicity_stage_drops_only_toxic_documents(stages):
    assert count_dropped_doc_ids(stages["input"], stages["toxicity"]) == Counter(
        [*range(4, 150, 5), TOXIC]
    )


def test_line_dedup_removes_duplicate_passages_and_updates_n_chars(stages):
    assert count_dropped_doc_ids(stages["toxicity"], stages["line_dedup"]) == {
        EXACT_COPY: 1
    }
    changed_rows = set(stages["line_dedup"]) - set(stages["toxicity"])
    assert [(row.doc_id, row.text, row.n_chars) for row in changed_rows] == [
        (PASSAGE_COPY, "bake mino", 9)
    ]


def test_keeps_one_document_per_near_duplicate_cluster(stages):
    assert count_dropped_doc_ids(stages["line_dedup"], stages["near_duplicates"]) == {
        PASSAGE_COPY: 1,
        NEAR_COPY: 1,
        REPEATED: 1,
    }


def test_mixing_preserves_total_word_count(stages):
    before, after = (
        sum(len(split_words(row.text)) for row in stages[name])
        for name in ("near_duplicates", "mixing")
    )
    assert (
        abs(after - before) <= 1
        and max(Counter(row.doc_id for row in stages["mixing"]).values()) == 3
    )
    assert all(row.n_chars == len(row.text) for row in stages["mixing"])


def test_every_mixed_row_is_encoded(stages):
    assert not count_dropped_doc_ids(stages["mixing"], stages["sentencepiece"])
    assert all(row.ids and row.round_trip for row in stages["sentencepiece"])


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_preserves_input_columns_with_conflicting_names(stages, name):
    assert stages[name][0].asDict().keys() == stages["input"][0].asDict().keys()
    assert {value for row in stages[name] for value in row[5:]} == {"mine"}


def test_empty_input(spark, tmp_path, tokenizers_dir):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )


def test_removes_near_duplicates_modified_by_line_dedup(
    spark, tmp_path, tokenizers_dir
):
    rng = random.Random(2)
    lines = [random_text(rng, 12) for _ in range(40)]
    edited_lines = [
        f"{line} bake" if i % 13 == 5 else line for i, line in enumerate(lines)
    ]
    shared_body = random_text(rng, 45)
    headers = [random_text(rng, 60) for _ in range(2)]
    texts = {
        1: "\n".join(lines),
        2: "\n".join(edited_lines),
        3: "\n".join([*lines[:4], random_text(rng, 400)]),
        4: "\n".join(headers),
        5: f"{headers[0]}\n{shared_body} bake",
        6: f"{headers[1]}\n{shared_body} mino",
    }
    rows = [(doc_id, text, None, "web", len(text)) for doc_id, text in texts.items()]
    documents(spark, rows + rows[2:3], METADATA_COLUMNS_DDL).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    expected_texts = {**texts, 3: texts[3].split("\n")[-1], 5: f"{shared_body} bake"}
    reference = SentencePieceProcessor(model_file=str(tokenizers_dir / PIECE_MODEL))
    encoded_rows = collect_sorted(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "ids"
    )
    assert encoded_rows == [
        (doc_id, reference.encode(expected_texts[doc_id])) for doc_id in (1, 3, 4, 5)
    ]


def test_encode_stage_handles_edge_cases_and_overwrites_only_output_columns(
    spark, tokenizers_dir
):
    df = with_conflicting_columns(
        documents(spark, enumerate(EDGE_CASE_TEXTS * 2)), "score", "ids"
    )
    encoded_rows = corpus_pipeline.encode(spark, df, "").collect()
    assert [bool(row.ids) for row in encoded_rows] == [
        bool(text) for text in EDGE_CASE_TEXTS * 2
    ]
    assert all(
        row.round_trip and row.score <= 0 and row.result == "mine"
        for row in encoded_rows
    )
