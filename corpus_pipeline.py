"""Pipeline from raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes the session, the previous stage's output and the corpus directory. Its result is
checkpointed as Parquet in the shared directory, so a failure recomputes at most one stage.
Every stage except the last preserves its input columns. Empty input produces empty output.
Every stage loads full texts, so task memory scales with the longest document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millgain.llm import jaccard, line_dedup, mixing, pieces, toxicity
from millgain.llm.queries import PIECE_MODEL, tokenizer_file
from millgain.llm.support.frames import has_word, read_table
from millgain.sources.workspace import new_temp_folder


def _pack_original_row(docs: DataFrame, *columns: str) -> DataFrame:
    """Select an operator's input columns, plus the full row as an ``original`` struct."""
    return docs.select("doc_id", "text", *columns, F.struct("*").alias("original"))


def _unpack_edited_rows(edited_df: DataFrame) -> DataFrame:
    """Restore the original rows with the edited ``text``, recomputing ``n_chars`` where the text changed."""
    row = F.col("original").withField("text", F.col("text"))
    if "n_chars" in edited_df.schema["original"].dataType.names:
        row = row.withField(
            "n_chars",
            F.expr("IF(text <=> original.text, original.n_chars, length(text))"),
        )
    return edited_df.select(row.alias("row")).select("row.*")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels.

    Scores depend only on the text, so duplicate rows get the same result. A score of exactly 0.5 is dropped.
    Null and empty texts are scored by the model's bias alone, so they are kept unless the bias favours
    toxic. If there are no labels, all rows are kept.
    """
    model = toxicity.train_toxicity(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return toxicity.drop_toxic(docs, model)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen line sequences, and drop documents left with no words as a result.

    Null and blank texts pass through unchanged. Rows with the same id and text get the same edits.
    """
    edited_df = line_dedup.delete_repeated_runs(_pack_original_row(docs))
    return _unpack_edited_rows(
        edited_df.where((F.col("n_lines_removed") == 0) | has_word(F.col("text")))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingles, Jaccard threshold of 0.8).

    Line deduplication removes the overlap that identifies a near duplicate, so edited documents are
    compared on both their current and original text. The lowest id is kept, and duplicate rows are reduced
    to one. Null and blank texts never match and are all kept.
    """
    return jaccard.drop_near_duplicates(
        docs, unedited=read_table(spark, sf_dir, "documents")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources with round-robin weights of 1, 2 and 3. A document appears once per epoch that samples it.

    Null counts as a source and sorts last. Documents with no words contribute nothing and are excluded.
    Duplicate rows count individually. Documents are sampled in hash order, so reruns are deterministic.
    """
    return _unpack_edited_rows(mixing.mix_sources(_pack_original_row(docs, "source")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its n-best SentencePiece segmentations; the first matches the tokenizer's.

    Null and empty texts produce no ids. Duplicate rows and tied segmentations are encoded consistently. The output
    columns ``ids``, ``score``, ``round_trip`` and ``alternatives`` overwrite input columns of the same name.
    """
    return pieces.encode_pieces(
        docs, pieces.PieceModel.from_file(tokenizer_file(PIECE_MODEL))
    ).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage's output is kept in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint_dir = new_temp_folder(spark, "corpus")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{checkpoint_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{checkpoint_dir}/{name}")
    return docs
