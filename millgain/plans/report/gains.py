"""Stages that compute each action's gain from the surrounding readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millgain.functions.rules import classify_case
from millgain.operators import scoring
from millgain.operators.readings import valid_readings
from millgain.operators.schedule import ANCHOR_COLUMNS, slot_anchors
from millgain.operators.scoring import BASELINE, RESPONSE
from millgain.operators.windows import Windows
from millgain.sources.plant import Plant

PERIOD_FIGURES = ("n_readings", "mean_tph", "mean_hl")


def window_readings(plant: Plant, phase: str) -> DataFrame:
    """Return the valid readings in the baseline or response window of each slot and mill."""
    windows = Windows(
        slot_anchors(plant), **{phase: scoring.gain_spans(plant.settings)[phase]}
    )
    return windows.join(valid_readings(plant, windows)).select(
        "slot", "n_molino", "ts", "value", "hl"
    )


def window_periods(plant: Plant, phase: str) -> DataFrame:
    """Aggregate readings into baseline buckets or response blocks for each slot and mill."""
    settings = plant.settings
    cells = scoring.gain_cells(plant, slot_anchors(plant), phase)
    return scoring.period_means(
        cells, ANCHOR_COLUMNS, settings.bucket_minutes, settings.block_minutes
    )


def lookback_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings in each baseline window, the hour leading up to the run."""
    return window_readings(Plant.from_folder(spark, data_dir), BASELINE)


def lookahead_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings in each response window, the hour starting at the action."""
    return window_readings(Plant.from_folder(spark, data_dir), RESPONSE)


def baseline_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean throughput and high limit per 15-minute bucket of each baseline window."""
    buckets = window_periods(Plant.from_folder(spark, data_dir), BASELINE)
    return buckets.select(
        "slot", "n_molino", F.col("period").alias("bucket_start"), *PERIOD_FIGURES
    )


def baseline_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline and case for each mill that acted, even if it has no response readings."""
    plant = Plant.from_folder(spark, data_dir)
    agg_exprs = [expr.alias(name) for name, expr in scoring.baseline_means().items()]
    baselines = window_periods(plant, BASELINE).groupBy(*ANCHOR_COLUMNS).agg(*agg_exprs)
    case = classify_case(
        F.col("baseline"), F.col("baseline_hl"), plant.settings.case_ratio
    )
    return baselines.select(
        "slot", "n_molino", "baseline", "baseline_hl", case.alias("caso")
    )


def response_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean throughput and high limit per block of each response window."""
    blocks = window_periods(Plant.from_folder(spark, data_dir), RESPONSE)
    return blocks.select(
        "slot", "n_molino", F.col("period").alias("block_start"), *PERIOD_FIGURES
    )


def block_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response block with its baseline and its contribution to the gain in tonnes."""
    plant = Plant.from_folder(spark, data_dir)
    cells = scoring.gain_cells(plant, slot_anchors(plant))
    return scoring.scored_blocks(cells, ANCHOR_COLUMNS, plant.settings).select(
        "slot",
        "n_molino",
        F.col("period").alias("block_start"),
        "baseline",
        "mean_tph",
        "delta",
    )


def mill_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report in long format: baseline, case and gain in tonnes per slot and mill."""
    return scoring.slot_gains(Plant.from_folder(spark, data_dir))
