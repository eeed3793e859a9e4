"""Look up the stored rows relevant to a micro-batch without a full table scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millgain.functions.clock import start_of_day, moment, period_start
from millgain.operators.merge import materialize_with_partitions
from millgain.sources.store import Table


def scan_batch_time_range(table: Table, batch_df: DataFrame) -> DataFrame:
    """Read the rows that could share a timestamp with the batch, from a table partitioned by day on ``ts``.

    The scan is pruned to the batch's days and filtered to the batch's time range within each hour,
    so an isolated late row pulls in very few stored rows. On the latest day, which consecutive
    batches keep hitting, files that end before the batch starts are skipped entirely.
    """
    if not table.partitions:
        return table.read()
    ts = F.col("ts")
    hour = period_start("ts", 60).alias("hour")
    hourly_ranges, days = materialize_with_partitions(
        table,
        batch_df.groupBy(hour).agg(F.min(ts).alias("ts"), F.max(ts).alias("until")),
        first_of_newest_day="min_by(ts, (-unix_date(date(ts)), ts))",
    )
    latest_day_min_ts = moment(hourly_ranges.figures["first_of_newest_day"])
    ranges_df = hourly_ranges.for_join.toDF("covered_hour", "since", "until")
    is_in_range = (F.col("hour") == F.col("covered_hour")) & ts.between(
        F.col("since"), F.col("until")
    )
    return (
        table.read(days)
        .where((ts < start_of_day(latest_day_min_ts)) | (ts >= latest_day_min_ts))
        .select("*", hour)
        .join(ranges_df, is_in_range, "left_semi")
        .drop("hour")
    )
