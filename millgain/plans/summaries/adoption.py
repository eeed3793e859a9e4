"""Operator adoption rates and response delays for the recommender's advice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millgain.functions.clock import month_of, period_start, seconds_between
from millgain.functions.rules import is_eligible
from millgain.operators.schedule import distinct_runs, run_anchors
from millgain.operators.selection import WeightedGroups
from millgain.sources.plant import Plant


def adoption_rates(plant: Plant) -> DataFrame:
    """Count total, logged and acted-on runs and compute the adoption rate per month, daily shift and mill."""
    shift_keys = ["month_start", "shift_hour"]
    runs = distinct_runs(plant.runs).select(
        "run_at",
        month_of("run_at").alias("month_start"),
        F.hour(period_start("run_at", plant.settings.slot_minutes)).alias("shift_hour"),
    )
    responses = (
        plant.mills.registered(plant.actions)
        .groupBy(F.col("created_at").alias("run_at"), "n_molino")
        .agg(F.max(is_eligible() & F.isnotnull("updated_at")).alias("acted"))
        .join(runs, "run_at")
        .groupBy(*shift_keys, "n_molino")
        .agg(F.count("*").alias("n_logged"), F.count_if("acted").alias("n_acted"))
    )
    return (
        plant.mills.for_each_mill(
            runs.groupBy(shift_keys).agg(F.count("*").alias("n_runs"))
        )
        .join(responses, [*shift_keys, "n_molino"], "left")
        .fillna(0, ["n_logged", "n_acted"])
        .withColumn("adoption_rate", F.col("n_acted") / F.col("n_runs"))
    )


def response_delays(plant: Plant) -> DataFrame:
    """Summarize the minutes from each run to its first action per mill and month, with exact quantiles."""
    keys = ["n_molino", "month_start"]
    delays = WeightedGroups.of(
        run_anchors(plant).select(
            "n_molino",
            month_of("run_at").alias("month_start"),
            (seconds_between("run_at", "action_at") / 60).alias("value"),
        ),
        keys,
    )
    stats = delays.rows.groupBy(keys).agg(
        F.count("*").alias("n_runs"),
        F.count_if(F.col("value") > 60).alias("n_over_hour"),
        F.avg("value").alias("mean_minutes"),
    )
    return stats.join(delays.quantiles(median_minutes=0.5, p90_minutes=0.9), keys)


def adoption_by_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mill's adoption rate for recommender runs, by month and daily shift."""
    return adoption_rates(Plant.from_folder(spark, data_dir))


def action_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay between a run and the first operator action, per mill and month."""
    return response_delays(Plant.from_folder(spark, data_dir))
