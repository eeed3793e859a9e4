"""Distributed prefix sums that split large groups across tasks to avoid skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millgain.operators.joins import materialize_with_stats
from millgain.sources.workspace import materialize


def prefix_sums(
    df: DataFrame,
    amount: Column,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a ``before`` column with the exclusive prefix sum of ``amount`` in each ``within`` group.

    Rows are range-partitioned, so a large group spans many partitions. Each partition computes its own
    running sum, and only the partition totals are accumulated across a group. ``order_by`` must have
    no ties, and the ``within`` columns must not contain nulls.
    """
    partitioned = materialize(
        df.repartitionByRange(*within, *order_by).withColumn(
            "range", F.spark_partition_id()
        )
    )
    partition_keys = [*within, "range"]
    totals = partitioned.groupBy(*partition_keys).agg(F.sum(amount).alias("total"))
    offset = F.sum("total").over(Window.partitionBy(*within).orderBy("range")) - F.col(
        "total"
    )
    partition_offsets = materialize_with_stats(
        totals.select(*partition_keys, offset.alias("carried"))
    )
    local_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = partitioned.withColumn(
        "before", F.sum(amount).over(local_window) - amount
    )
    return local_sums.join(partition_offsets.for_join, partition_keys).select(
        *df.columns, (F.col("before") + F.col("carried")).alias("before")
    )
