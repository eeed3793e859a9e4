"""Gains relative to the plant's output and energy consumption."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millgain.functions.clock import month_of
from millgain.functions.sql import alias_columns
from millgain.operators.catalog import lowest_thresholds
from millgain.operators.joins import join_on_tag
from millgain.operators.readings import FEED, POWER, mill_signals
from millgain.operators.schedule import slot_anchors
from millgain.operators.scoring import (
    BASELINE,
    GAIN_KEY,
    RESPONSE,
    gain_spans,
    in_phase,
)
from millgain.operators.windows import Windows
from millgain.plans.effects.variants import score_observed_time
from millgain.plans.signals.throughput import tonnes_per_slot
from millgain.sources.plant import Plant


def share_of_output(plant: Plant) -> DataFrame:
    """Compute tonnes ground, tonnes gained and the gain's share of output per mill and month.

    The share uses the observed-time gain, because only that is measured in actual tonnes.
    """
    tonnage = tonnes_per_slot(plant).select(*GAIN_KEY, "tonnes")
    gains = score_observed_time(plant).select(*GAIN_KEY, "gain", "observed_gain")
    totals = alias_columns(
        tonnes="zeroifnull(sum(tonnes))",
        n_scored="count(gain)",
        reported_gain="zeroifnull(sum(gain))",
        observed_gain="zeroifnull(sum(observed_gain))",
    )
    return (
        tonnage.unionByName(gains, allowMissingColumns=True)
        .groupBy("n_molino", month_of("slot").alias("month_start"))
        .agg(*totals)
        .withColumn("share", F.try_divide("observed_gain", "tonnes"))
    )


def specific_energy(plant: Plant) -> DataFrame:
    """Compute kWh per tonne in each action's baseline and response windows, and their ratio.

    Each timestamp is counted once, and only if the mill has a positive power reading and is above
    its lowest threshold.
    """
    windows = Windows(slot_anchors(plant), **gain_spans(plant.settings))
    signals = plant.mills.describe(
        mill_signals(plant, windows, tph=FEED, power=POWER), "tag"
    )
    grinding_readings = join_on_tag(signals, lowest_thresholds(plant)).where(
        "tph > threshold AND power > 0"
    )

    def compute_kwh_per_tonne(phase: str) -> Column:
        power, tph = (
            F.sum(F.when(in_phase(phase), F.col(name))) for name in ("power", "tph")
        )
        return F.try_divide(power, tph).alias(f"{phase}_kwh_per_tonne")

    return (
        windows.join(grinding_readings)
        .groupBy(GAIN_KEY)
        .agg(compute_kwh_per_tonne(BASELINE), compute_kwh_per_tonne(RESPONSE))
        .withColumn(
            "energy_ratio",
            F.try_divide("response_kwh_per_tonne", "baseline_kwh_per_tonne"),
        )
        .where("energy_ratio IS NOT NULL")
    )


def gain_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each mill's monthly output attributable to acting on advice."""
    return share_of_output(Plant.from_folder(spark, data_dir))


def action_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mill's energy use per tonne before and after each action."""
    return specific_energy(Plant.from_folder(spark, data_dir))
