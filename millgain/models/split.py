"""Chronological train/test split."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millgain.functions.clock import moment

TRAINING_SHARE = 0.75

# For offsets above this limit, the search is narrowed to progressively finer time buckets before sorting.
# The finest bucket matches the timestamp resolution, so it holds only one distinct timestamp.
MAX_SORTED_TIMES = 20_000
PERIODS = ("days", "minutes", "seconds", "milliseconds", "microseconds")


def first_test_time(df: DataFrame, time_column: str) -> datetime | None:
    """Return the first timestamp after the earliest ``TRAINING_SHARE`` of distinct ones (count rounded down)."""
    timestamps = df.select(F.col(time_column).alias("ts")).dropna().distinct()
    offset = math.floor(timestamps.count() * TRAINING_SHARE)
    for unit in PERIODS:
        if offset <= MAX_SORTED_TIMES:
            break
        for start, count in sorted(
            timestamps.groupBy(F.window("ts", f"1 {unit}")["start"]).count().collect()
        ):
            if offset < count:
                break
            offset -= count
        end = start + timedelta(**{unit: 1})
        timestamps = timestamps.where(
            (F.col("ts") >= moment(start)) & (F.col("ts") < moment(end))
        )
    cutoff_row = timestamps.orderBy("ts").offset(offset).first()
    return cutoff_row and cutoff_row["ts"]


def with_split(df: DataFrame, time_column: str) -> DataFrame:
    """Add an ``is_test`` flag. ``df`` is scanned more than once and should be materialized."""
    cutoff = first_test_time(df, time_column)
    return df.withColumn("is_test", F.col(time_column) >= moment(cutoff))
