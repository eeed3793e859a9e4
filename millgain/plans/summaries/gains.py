"""Gain rollups, running totals, rankings and attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millgain.functions.clock import day_of, month_of
from millgain.functions.text import advice_kind
from millgain.operators.joins import MaterializedFrame, materialize_with_stats
from millgain.operators.schedule import Calendar, eligible_actions
from millgain.operators.scoring import GAIN_KEY, slot_gains
from millgain.settings import MINUTES_PER_DAY
from millgain.sources.plant import Plant


def roll_up(gains: DataFrame) -> DataFrame:
    """Aggregate gains by day, month and all time. A null mill or case marks a subtotal over that dimension."""
    periods = F.create_map(
        F.lit("day"),
        day_of("slot"),
        F.lit("month"),
        month_of("slot"),
        F.lit("all"),
        F.lit(None),
    )
    period_keys = ["grain", "period_start"]
    grouping_sets = [
        period_keys + keys
        for keys in (["n_molino", "caso"], ["n_molino"], ["caso"], [])
    ]
    return (
        gains.select("n_molino", "caso", "gain", F.explode(periods).alias(*period_keys))
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            F.count("*").alias("n_scored"),
            F.sum("gain").alias("total_gain"),
            F.avg("gain").alias("mean_gain"),
            F.stddev_samp("gain").alias("sd_gain"),
        )
    )


def running_totals(plant: Plant) -> DataFrame:
    """Return the gain per mill and slot, with cumulative, month-to-date and trailing-week totals.

    Window partitions have one row per slot, so they scale with the calendar, not the number of readings.
    """
    calendar = Calendar.of(plant)
    gains = slot_gains(plant, calendar).select(*GAIN_KEY, "gain")
    slots_per_week = 7 * MINUTES_PER_DAY // plant.settings.slot_minutes
    mill_window = Window.partitionBy("n_molino").orderBy("slot")
    month_window = Window.partitionBy("n_molino", month_of("slot")).orderBy("slot")
    total = F.sum(F.coalesce("gain", F.lit(0.0)))
    return (
        plant.mills.for_each_mill(calendar.slots.select("slot", "run_at"))
        .join(gains, GAIN_KEY, "left")
        .select(
            *GAIN_KEY,
            F.coalesce("gain", F.when(F.isnotnull("run_at"), 0.0)).alias("gain"),
            total.over(mill_window).alias("total_to_date"),
            total.over(month_window).alias("month_to_date"),
            total.over(mill_window.rowsBetween(1 - slots_per_week, 0)).alias(
                "trailing_week"
            ),
        )
    )


def top_and_bottom_gains(gains: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each mill's highest and lowest gains, compared to six decimals with ties broken by earliest slot."""
    signs = F.create_map(F.lit("best"), F.lit(-1), F.lit("worst"), F.lit(1))
    rank_window = Window.partitionBy("n_molino", "side").orderBy(
        F.col("sign") * F.round("gain", 6), "slot"
    )
    return (
        gains.select("*", F.explode(signs).alias("side", "sign"))
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .select("n_molino", "side", "place", "slot", "caso", "baseline", "gain")
    )


def attribute_gains_to_advice(
    gains: MaterializedFrame, actions: DataFrame
) -> DataFrame:
    """Return one row per gain and kind of ``advice`` applied at its ``action_at``, each with an equal ``share``."""
    applied_actions = eligible_actions(actions).select(
        "n_molino",
        F.col("created_at").alias("run_at"),
        F.col("updated_at").alias("action_at"),
        "description",
    )
    return (
        applied_actions.join(gains.for_join, ["n_molino", "run_at", "action_at"])
        .select(*gains.frame.columns, advice_kind("description").alias("advice"))
        .distinct()
        .withColumn("share", 1 / F.count("*").over(Window.partitionBy(GAIN_KEY)))
    )


def totals_by_advice(gains: DataFrame, actions: DataFrame) -> DataFrame:
    """Sum the gain shares from ``attribute_gains_to_advice`` per advice and case."""
    return (
        attribute_gains_to_advice(materialize_with_stats(gains), actions)
        .groupBy("advice", "caso")
        .agg(
            F.count("*").alias("n_scored"),
            F.count_distinct("n_molino").alias("n_mills"),
            F.sum(F.col("gain") * F.col("share")).alias("total_gain"),
        )
    )


def gain_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up gains by day, month and all time, per mill and case, with plant-level subtotals."""
    return roll_up(slot_gains(Plant.from_folder(spark, data_dir)))


def cumulative_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative, month-to-date and trailing-week gain per mill and slot."""
    return running_totals(Plant.from_folder(spark, data_dir))


def extreme_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mill's top ten and bottom ten slots by gain."""
    return top_and_bottom_gains(slot_gains(Plant.from_folder(spark, data_dir)))


def gain_by_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute gains to the kind of advice that operators applied first."""
    plant = Plant.from_folder(spark, data_dir)
    return totals_by_advice(slot_gains(plant), plant.actions)
