"""Size shuffle partitions by row count.

Spark sizes partitions by compressed bytes. A reading takes about ten bytes compressed but several hundred
once grouped and sorted, so a task sized that way would need gigabytes of memory.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 1_000_000
MAX_ROWS_PER_TASK = 6_000_000

# Above this partition count, Spark buffers shuffle writes and may spill, so larger partitions are cheaper.
UNBUFFERED_TASKS = 200


def task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count for ``n_rows`` that uses every core without oversized tasks."""
    preferred_count = min(math.ceil(n_rows / ROWS_PER_TASK), UNBUFFERED_TASKS)
    return max(
        spark.sparkContext.defaultParallelism,
        preferred_count,
        math.ceil(n_rows / MAX_ROWS_PER_TASK),
    )


def repartition_by_size(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition about ``n_rows`` rows by ``keys`` into ``task_count`` partitions, which AQE does not coalesce."""
    return df.repartition(task_count(df.sparkSession, n_rows), *keys)
