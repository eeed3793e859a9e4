"""Test the LLM queries on a sample corpus against their SQL definitions or for held-out accuracy."""

from __future__ import annotations

import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from millgain.definitions import load_sql_definition
from millgain.llm import queries
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def corpus(samples) -> str:
    return str(samples / "sf0.01")


def join_corpus_table(result_df, corpus: str, table: str) -> pd.DataFrame:
    return (
        result_df.toArrow()
        .to_pandas()
        .merge(pd.read_parquet(f"{corpus}/{table}.parquet"))
        .sort_values("doc_id")
    )


def assign_folds(pdf: pd.DataFrame, n_folds: int) -> pd.Series:
    return pdf["doc_id"].map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % n_folds)


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_verdicts,
        queries.jaccard_components,
        queries.embedding_duplicates,
        queries.benchmark_contamination,
    ],
)
def test_query_matches_sql_definition(spark, corpus, query):
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in ("documents", "embeddings", "benchmark"):
            connection.read_parquet(f"{corpus}/{table}.parquet").create_view(table)
        assert_same_rows(
            query(spark, corpus),
            connection.sql(load_sql_definition(query.__name__)).to_arrow_table(),
        )


def test_toxicity_accuracy_on_held_out_documents(spark, corpus):
    pdf = join_corpus_table(queries.toxicity_scores(spark, corpus), corpus, "labels")
    assert (pdf["held_out"] == (assign_folds(pdf, 5) == 0)).all()
    assert (
        pdf[pdf["held_out"]]
        .eval("predicted == toxic")
        .groupby(pdf["toxic"])
        .mean()
        .min()
        > 0.9
    )


def test_language_accuracy_on_held_out_documents(spark, corpus):
    pdf = join_corpus_table(
        queries.language_predictions(spark, corpus), corpus, "documents"
    )
    assert (pdf["held_out"] == (assign_folds(pdf, 4) == 2)).all() and pdf[
        "score"
    ].between(0, 1).all()
    assert pdf[pdf["held_out"]].eval("lang_pred == lang").mean() > 0.97


def test_token_index_matches_reference_tokenizer(spark, corpus, tokenizers_dir):
    pdf = join_corpus_table(queries.token_index(spark, corpus), corpus, "documents")
    tokenizer = Tokenizer.from_file(str(tokenizers_dir / queries.BYTE_TOKENIZER))
    ids = [
        np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        for text in pdf["text"]
    ]
    assert pdf["ids_crc32"].tolist() == list(map(zlib.crc32, ids))
    assert (pdf["start"] + pdf["n_tokens"]).tolist() == np.cumsum(
        list(map(len, ids))
    ).tolist()


def test_best_segmentations_match_sentencepiece(spark, corpus, tokenizers_dir):
    pdf = join_corpus_table(
        queries.piece_segmentations(spark, corpus), corpus, "documents"
    )
    tokenizer = SentencePieceProcessor(
        model_file=str(tokenizers_dir / queries.PIECE_MODEL)
    )
    assert (
        pdf["ids"].map(list).tolist() == tokenizer.encode(pdf["text"].tolist())
        and pdf["round_trip"].all()
    )


def test_line_dedup_removes_repeated_three_line_spans_and_keeps_first_occurrences(
    spark, corpus
):
    pdf = join_corpus_table(
        queries.deduplicated_lines(spark, corpus).withColumnRenamed("text", "edited"),
        corpus,
        "documents",
    )
    seen = set()
    for text, edited, removed_spans in zip(
        pdf["text"], pdf["edited"], pdf["removed"], strict=True
    ):
        removed = {
            line_no
            for span in removed_spans
            for line_no in range(span["first"], span["last"] + 1)
        }
        assert edited == "\n".join(
            line
            for line_no, line in enumerate(text.split("\n"))
            if line_no not in removed
        )
        non_blank = [
            (line_no, line.strip())
            for line_no, line in enumerate(text.split("\n"))
            if line.strip()
        ]
        for i, (line_no, line) in enumerate(non_blank):
            line_nos, span = zip(*non_blank[i : i + 3], strict=True)
            assert (line in seen or line_no not in removed) and (
                len(span) < 3 or span not in seen or removed >= set(line_nos)
            )
            seen |= {line, span}
    assert pdf["n_lines_removed"].sum() > 0


def test_source_mix_preserves_total_word_count_and_meets_targets(spark, corpus):
    pdf = join_corpus_table(queries.source_mix(spark, corpus), corpus, "documents")
    sources = pdf.groupby("source").agg(
        taken=("taken", "sum"), target=("target", "max")
    )
    assert np.allclose(sources["taken"], sources["target"], rtol=0, atol=0.5)
    assert (
        sources["target"].sum() == pytest.approx(pdf["size"].sum())
        and (pdf["taken"] <= 3 * pdf["size"]).all()
    )


def test_detects_license_notices_without_false_positives(spark, corpus):
    phrases = {
        "All-Rights-Reserved": "all rights reserved",
        "Apache-2.0": "apache license version 2 0",
        "CC-BY-NC-4.0": "cc by nc 4 0",
        "GPL-3.0": "gnu general public license version 3",
        "MIT": "mit license",
    }
    pdf = join_corpus_table(queries.license_notices(spark, corpus), corpus, "documents")
    normalized = pdf["text"].str.lower().str.replace(r"\W+", " ", regex=True)
    assert pdf["licenses"].map(list).tolist() == [
        [name for name in phrases if phrases[name] in text] for text in normalized
    ]
