"""Upsert into stored tables by key, rewriting only the affected partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millgain.operators import tasks
from millgain.operators.joins import MaterializedFrame, materialize_with_stats
from millgain.sources.store import Table

TASK = "_task"


def materialize_with_partitions(
    table: Table, rows: DataFrame, **metric_exprs: str
) -> tuple[MaterializedFrame, list[str]]:
    """Run ``materialize_with_stats`` on ``rows`` and also return the partitions of ``table`` they belong to."""
    materialized = materialize_with_stats(
        rows, partitions=f"collect_set({table.partitioning.key})", **metric_exprs
    )
    return materialized, materialized.figures["partitions"]


def gather(table: Table, rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition once, both to co-locate rows with equal ``keys`` and to write them to ``table``.

    The keys must determine the table partition. Partitions are packed by row count into tasks of bounded size,
    and are split by key hash only when too large for one task. Adds the partition name and ``TASK`` columns.
    A window over those two and the keys needs no further shuffle, nor does ``Table.replace_gathered``.
    """
    spark = rows.sparkSession
    partitioning = table.partitioning
    hashed = rows.withColumn("_partition", F.xxhash64(F.expr(partitioning.value)))
    partition_sizes = (
        hashed.groupBy("_partition").agg(F.count("*").alias("_size")).toArrow()
    )
    counts = partition_sizes["_size"].to_numpy()
    offsets = spark.createDataFrame(
        partition_sizes.append_column("_start", [counts.cumsum() - counts])
    )
    n_rows = max(int(counts.sum()), 1)
    n_tasks = tasks.task_count(spark, n_rows)
    n_splits = F.ceil(F.col("_size") / tasks.ROWS_PER_TASK)
    position = F.col("_start") + F.pmod(F.xxhash64(*keys), n_splits) / n_splits * F.col(
        "_size"
    )
    return (
        hashed.join(F.broadcast(offsets), "_partition", "left")
        .withColumn(TASK, F.zeroifnull(position * n_tasks / n_rows).cast("int"))
        .drop(*offsets.columns)
        .repartitionById(n_tasks, TASK)
        .withColumn(partitioning.name, F.expr(partitioning.key))
    )


def upsert(table: Table, rows: DataFrame, keys: Sequence[str]) -> None:
    """Insert ``rows``, replacing existing rows with the same keys. The keys must determine the partition."""
    updates, partitions = materialize_with_partitions(table, rows)
    if partitions:
        table.replace_keys(updates.for_join.select(*keys), updates.frame, partitions)


def top_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the highest-ranked row per key, ordered by ``order_cols`` with nulls ranked lowest.

    Uses an aggregation rather than a window, so keys with many versions are reduced before the shuffle.
    """
    top_rows = rows.groupBy(*keys).agg(F.max(F.struct(*order_cols)).alias("winner"))
    return top_rows.select(*keys, "winner.*")
