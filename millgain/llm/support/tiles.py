"""Tiled pairwise comparison that avoids materializing candidate pairs.

A group that is too large for one task is split into parts, and each task compares one tile: two parts,
or one part with itself. The task returns only the comparison results.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millgain.operators.joins import join_summary, materialize_with_stats, salted_join
from millgain.sources.workspace import materialize

# Partner parts for an all-pairs comparison within a group.
ALL_PARTS_EXPR = "sequence(0, n_parts - 1)"

# Partner parts after ``with_core_aware_parts``: core parts are compared with non-core parts, but not each other.
NON_CORE_PARTNERS_EXPR = "sequence(0, n_outer + IF(part < n_outer, n_inner, 0) - 1)"


def merge_overlapping_buckets(members: DataFrame) -> DataFrame:
    """Merge overlapping buckets of similar items so that each item is shuffled about once.

    ``members`` has one ``(pivot, node)`` row per node per bucket, where the pivot represents the bucket's
    smallest member. Buckets merge if they have the same minimum pivot across all their members' buckets.
    Buckets are never split, so nodes that shared a bucket share a ``group`` in the result. Merging is
    limited to one hop, so a chain of weak similarities does not collapse into a single group.
    """
    deduplicated = members.select("pivot", "node").repartition("node").distinct()
    with_min_pivot = materialize(
        deduplicated.withColumn(
            "least", F.min("pivot").over(Window.partitionBy("node"))
        )
    )
    pivot_groups = with_min_pivot.groupBy("pivot").agg(
        F.min("least").alias("group"), F.count("*").alias("n_rows")
    )
    assignments = join_summary(
        with_min_pivot.drop("least"), pivot_groups.where("n_rows > 1"), ["pivot"]
    )
    return assignments.select("group", "node").repartition("node").distinct()


def hash_to_part(n_parts: Column) -> Column:
    """Hash ``node`` into one of ``n_parts`` parts."""
    return F.pmod(F.xxhash64("node"), n_parts)


def join_groups(members: DataFrame, groups: DataFrame, how: str = "inner") -> DataFrame:
    """Join members to a per-``group`` summary with ``n_rows`` counts, using a broadcast join if small, else salting."""
    materialized = materialize_with_stats(groups)
    if materialized.is_small:
        return members.join(materialized.for_join.drop("n_rows"), "group", how)
    return salted_join(
        members, materialized.frame.drop("n_rows"), ["group"], materialized.frame, how
    )


def with_parts(members: DataFrame, weight: Column, part_weight: int) -> DataFrame:
    """Add ``n_parts`` and ``part`` columns that split each ``group`` into parts weighing about ``part_weight``."""
    n_parts = F.ceil(F.sum(weight) / part_weight).alias("n_parts")
    group_sizes = members.groupBy("group").agg(n_parts, F.count("*").alias("n_rows"))
    joined = join_groups(members, group_sizes.where("n_parts > 1"), "left")
    return joined.fillna({"n_parts": 1}).withColumn(
        "part", hash_to_part(F.col("n_parts"))
    )


def with_core_aware_parts(
    members: DataFrame, core: Column, weight: Column, part_weight: int
) -> DataFrame:
    """Add ``part``, splitting each ``group`` into ``n_outer`` parts, then ``n_inner`` parts for its largest core.

    Members with the same non-null ``core`` need not be compared; null means no core. The tile count then
    grows linearly with the size of the largest core, and groups that consist of a single core are dropped.
    """
    aggregates = F.sum(weight).alias("weight"), F.count("*").alias("n_rows")
    core_stats = members.groupBy("group", core.alias("largest")).agg(*aggregates)
    core_weight = F.when(F.isnotnull("largest"), F.col("weight"))
    max_core_weight = F.zeroifnull(F.max(core_weight))
    group_layouts = core_stats.groupBy("group").agg(
        F.max_by("largest", core_weight).alias("largest"),
        F.ceil(max_core_weight / part_weight).alias("n_inner"),
        F.ceil((F.sum("weight") - max_core_weight) / part_weight).alias("n_outer"),
        F.sum("n_rows").alias("n_rows"),
    )
    joined = join_groups(
        members, group_layouts.where("n_inner > 0 OR n_outer > 1"), "left"
    )
    n_inner = F.col("n_inner")
    n_outer = F.col("n_outer")
    part = F.when(core == F.col("largest"), n_outer + hash_to_part(n_inner)).otherwise(
        hash_to_part(n_outer)
    )
    return (
        joined.fillna({"n_inner": 0, "n_outer": 1})
        .where(n_outer > 0)
        .withColumn("part", part)
        .drop("largest")
    )


def compare_tiles(
    members: DataFrame,
    partners: Column,
    compare: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Call ``compare`` on every tile. ``partners`` lists the parts to compare with each row's own part."""

    def apply(tile: pa.Table) -> pa.Table:
        return pa.Table.from_batches([compare(pa.concat_batches(tile.to_batches()))])

    exploded = members.withColumn("partner", F.explode(partners))
    tiled = exploded.withColumns(
        {"low": F.least("part", "partner"), "high": F.greatest("part", "partner")}
    )
    return (
        tiled.drop("partner")
        .groupBy("group", "low", "high")
        .applyInArrow(apply, schema)
    )
