"""DataFrame helpers for reading a corpus, building row keys and adding result columns to any schema."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millgain.sources.workspace import new_temp_folder

WHITE_SPACE = r"\x20\x09-\x0D"

ROW_KEY = ["key_id", "key_text"]
NULL_ID_SENTINEL = 2**63 - 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` under ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace, which is what ``\\s`` matches in Spark."""
    return F.array_remove(F.split(text, r"\s"), "")


def word_count(text: Column) -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.coalesce(F.array_size(split_words(text)), F.lit(0)).cast("long")


def has_word(text: Column) -> Column:
    return text.rlike(f"[^{WHITE_SPACE}]")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the decimal ``doc_id`` modulo ``n_folds`` is ``fold``. Null IDs match no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def _key_parts(documents: DataFrame) -> list[Column]:
    return [
        F.coalesce(documents["doc_id"].cast("long"), F.lit(NULL_ID_SENTINEL)),
        F.xxhash64(documents["text"]),
    ]


def row_key(documents: DataFrame) -> list[Column]:
    """Build the ``ROW_KEY`` columns, which identify and order documents despite duplicate IDs. Null IDs sort last."""
    return [
        expr.alias(name)
        for expr, name in zip(_key_parts(documents), ROW_KEY, strict=True)
    ]


def join_by_row_key(documents: DataFrame, keyed_df: DataFrame, how: str) -> DataFrame:
    """Join documents to ``keyed_df`` on its ``ROW_KEY`` columns, then drop those columns."""
    right_keys = [keyed_df[name] for name in ROW_KEY]
    join_conditions = [
        left == right
        for left, right in zip(_key_parts(documents), right_keys, strict=True)
    ]
    return documents.join(keyed_df, join_conditions, how).drop(*right_keys)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names."""
    temp_name = unique_column_name(df, "result")
    with_struct = df.withColumn(temp_name, struct_col)
    fields = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


@contextmanager
def scratch_tables(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that checkpoints a DataFrame to compressed Parquet and reads it back.

    Tables are written to a new directory on shared storage, so they survive executor loss. The directory
    is deleted on exit, so any DataFrame that depends on them must be evaluated inside the ``with`` block.
    """
    temp_dir = new_temp_folder(spark, purpose)
    table_ids = itertools.count()

    def checkpoint(df: DataFrame) -> DataFrame:
        path = f"{temp_dir}/{next(table_ids)}"
        df.write.parquet(path, compression="zstd")
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield checkpoint
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(temp_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )
