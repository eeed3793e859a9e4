"""Breakdown of each mill's lost tonnage relative to its high limit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millgain.functions.clock import day_of, start_of_day, minutes, seconds_between
from millgain.operators.catalog import mill_catalog
from millgain.operators.joins import materialize_with_stats
from millgain.operators.series import within_chunk
from millgain.plans.signals.throughput import MILL, forward_fill_limits
from millgain.sources.plant import Plant

# Maps each daily metric to the hourly rate column that it integrates over time.
RATES = {"held_hours": "one", "tonnes": "value", "lost_tonnes": "shortfall"}


def operating_state(case_ratio: float) -> Column:
    """Classify ``value`` against ``hl`` and the mill's grinding ``threshold``, using the first matching state."""
    value, limit = F.col("value"), F.col("hl")
    return (
        F.when(limit.isNull() | (limit <= 0), "no_limit")
        .when(value <= F.col("threshold"), "stopped")
        .when(value >= limit * case_ratio, "near_limit")
        .otherwise("headroom")
    )


def daily_capacity_losses(plant: Plant, max_hold_minutes: int = 30) -> DataFrame:
    """Compute hours, tonnes ground and shortfall against the limit per mill, day and ``operating_state``.

    Each non-negative reading and its forward-filled high limit are held until the mill's next reading,
    up to ``max_hold_minutes``; the final reading has zero duration. Running above the limit does not
    offset losses, and the loss is null without a limit. Hold intervals are summed within each time chunk.
    Only a chunk's last interval, which may cross midnight, depends on the next chunk for its end time.
    """

    def get_hold_end(start_col: str, next_ts: Column) -> Column:
        return F.least(
            F.coalesce(next_ts, start_col), F.col(start_col) + minutes(max_hold_minutes)
        )

    thresholds = materialize_with_stats(
        mill_catalog(plant).groupBy(MILL).agg(F.min("threshold").alias("threshold"))
    )
    intervals = (
        forward_fill_limits(plant)
        .where("value >= 0")
        .withColumn("next_ts", F.lead("ts").over(within_chunk(MILL)))
        .join(thresholds.for_join, MILL, "left")
        .withColumns(
            {
                "state": operating_state(plant.settings.case_ratio),
                "one": F.lit(1.0),
                "shortfall": F.expr("if(hl > 0, greatest(hl - value, 0), NULL)"),
                "seconds": seconds_between("ts", get_hold_end("ts", F.col("next_ts"))),
            }
        )
    )
    per_chunk = intervals.groupBy("chunk", *MILL, "state").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.bool_or(F.isnull("next_ts")).alias("ends_chunk"),
        *(
            F.sum(F.col("seconds") * F.col(rate)).alias(f"inner_{rate}")
            for rate in RATES.values()
        ),
        *(F.max_by(rate, "ts").alias(f"last_{rate}") for rate in RATES.values()),
    )

    lookahead_window = (
        Window.partitionBy(MILL)
        .orderBy(F.desc("last_ts"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    tail_end = get_hold_end(
        "last_ts", F.when(F.col("ends_chunk"), F.min("first_ts").over(lookahead_window))
    )
    day = F.col("loss_date")
    tail_seconds = seconds_between(
        F.greatest("last_ts", start_of_day(day)),
        F.least("tail_end", start_of_day(day + 1)),
    )
    is_chunk_day = day == day_of("chunk")
    totals = [
        (
            F.sum(
                F.when(is_chunk_day, F.col(f"inner_{rate}")).otherwise(0)
                + tail_seconds * F.col(f"last_{rate}")
            )
            / 3600
        ).alias(name)
        for name, rate in RATES.items()
    ]
    return (
        per_chunk.withColumn("tail_end", tail_end)
        .withColumn(
            "loss_date", F.explode(F.sequence(day_of("chunk"), day_of("tail_end")))
        )
        .groupBy(*MILL, "loss_date", "state")
        .agg(*totals)
        .where("held_hours > 0")
    )


def capacity_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each mill's daily shortfall against its high limit into stoppages and headroom advice could recover."""
    return daily_capacity_losses(Plant.from_folder(spark, data_dir))
