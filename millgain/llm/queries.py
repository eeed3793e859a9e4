"""Queries that run each operator with its standard settings on the full tables in a corpus directory."""

from __future__ import annotations

import os
import zlib
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millgain.llm import (
    decontamination,
    embedding_dedup,
    jaccard,
    language,
    licenses,
    line_dedup,
    mixing,
    pieces,
    quality,
    token_files,
    toxicity,
)
from millgain.llm.support.arrays import RaggedArray
from millgain.llm.support.frames import in_fold, read_table
from millgain.llm.support.texts import block_udf
from millgain.sources.workspace import new_temp_folder

BYTE_TOKENIZER, END_ID = "byte_bpe_50k.json", 2
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability. Labels of the ``held_out`` 20% are excluded from training."""
    texts = _read_texts(spark, data_dir)
    held_out = in_fold(0, 5)
    model = toxicity.train_toxicity(
        texts, read_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return toxicity.score_toxicity(texts, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line and fifty-word spans in the documents, keeping the first occurrence."""
    return line_dedup.delete_repeated_runs(_read_texts(spark, data_dir))


def _compute_checksums(lists: pa.Array) -> pa.Array:
    ids = RaggedArray.of_lists(lists)
    return pa.array(
        [zlib.crc32(ids[row].astype("<u4")) for row in range(len(ids))], pa.int64()
    )


def token_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, and read back each document's offset, token count and checksum."""
    encoder = token_files.TextEncoder.from_file(
        tokenizer_file(BYTE_TOKENIZER, tokenizer_dir), END_ID
    )
    output_dir = new_temp_folder(spark, "token-files")
    token_files.write_token_files(_read_texts(spark, data_dir), output_dir, encoder)
    return token_files.read_token_files(spark, output_dir).select(
        "doc_id",
        "start",
        F.size("ids").cast("long").alias("n_tokens"),
        block_udf(_compute_checksums, "long")("ids").alias("ids_crc32"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words to take from each document, cycling source weights 1, 2 and 3, for up to three epochs."""
    return mixing.plan_mix(read_table(spark, data_dir, "documents"))


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at a Jaccard threshold of 0.9 over three-word shingles."""
    return jaccard.similar_groups(
        _read_texts(spark, data_dir),
        jaccard.JaccardSimilarity(shingle_words=3, threshold=0.9),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text measures, whether it is too short or repetitive, and the cascade result."""
    texts = _read_texts(spark, data_dir)
    cascade = quality.plan_cascade(texts, reported=quality.MEASURES)
    return quality.apply_cascade(texts, cascade, reported=quality.MEASURES).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed",
        "kept",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses mentioned in each document, with their match positions."""
    return licenses.scan_licenses(_read_texts(spark, data_dir)).select(
        "doc_id", "licenses", "matches"
    )


def piece_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's four best segmentations, and whether the best decodes back to the original text."""
    model = pieces.PieceModel.from_file(tokenizer_file(PIECE_MODEL, tokenizer_dir))
    return pieces.encode_pieces(_read_texts(spark, data_dir), model).drop("text")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag rejections. The ``held_out`` 25% is excluded from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = language.train_language_model(documents.where(~held_out))
    return language.identify_languages(
        documents.select("doc_id", "text"), model
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("nearest").alias("lang_pred"),
        "score",
        "rejected",
        "cross_entropy",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity 0.95 or above, its duplicate group, and whether to keep it."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by ``benchmark`` 10-grams, and hash the matching item ids."""
    contamination_df = decontamination.find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )
