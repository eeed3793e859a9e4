"""Sensitivity analyses that each vary one assumption of the gain formula."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millgain.functions.clock import (
    block_start,
    common_bucket_minutes,
    minutes,
    period_start,
    seconds_between,
)
from millgain.operators.catalog import lowest_thresholds
from millgain.operators.joins import join_on_tag
from millgain.operators.overlaps import overlapping_gain_cells
from millgain.operators.schedule import (
    ANCHOR_COLUMNS,
    distinct_runs,
    run_anchors,
    slot_anchors,
)
from millgain.operators.scoring import (
    BASELINE,
    GAIN_KEY,
    RESPONSE,
    cell_totals,
    gain_cell_minutes,
    gain_cells,
    gain_spans,
    in_phase,
    score_cells,
    score_instants,
    scored_blocks,
    sum_gains,
)
from millgain.operators.selection import WeightedGroups
from millgain.operators.totals import plant_instant_totals, sum_totals, weighted_values
from millgain.operators.windows import Span, Windows, lookahead, lookback
from millgain.plans.signals.throughput import with_carried_limit
from millgain.sources.plant import Plant
from millgain.sources.workspace import materialize


def score_every_run(plant: Plant) -> DataFrame:
    """Compute each mill's gain for every run it acted on, not just each slot's selected run."""
    anchors = materialize(
        run_anchors(plant).join(distinct_runs(plant.runs), "run_at", "left_semi")
    )
    cells = overlapping_gain_cells(plant, anchors)
    return score_cells(cells, ["run_at", "n_molino", "action_at"], plant.settings).drop(
        "n_blocks"
    )


def sweep(
    plant: Plant,
    baseline_minutes: Sequence[int] = (30, 60, 120),
    block_minutes: Sequence[int] = (15, 30, 50, 60, 120),
) -> DataFrame:
    """Compute total gain per mill and case for every combination of baseline length and block width.

    Readings are scanned once and pre-aggregated into cells fine enough for all combinations. Cells
    are repartitioned by anchor before being exploded, so the exploded rows are not shuffled.
    """
    settings = plant.settings
    baseline_lengths = sorted(set(baseline_minutes))
    # Each baseline window is named after its length. All of them share one response window.
    spans = {str(length): lookback("run_at", length) for length in baseline_lengths}
    windows = Windows(
        slot_anchors(plant), **spans, response=gain_spans(settings)[RESPONSE]
    )
    cell_minutes = common_bucket_minutes(settings.bucket_minutes, *block_minutes)
    applicable_lengths = F.when(in_phase(RESPONSE), F.lit(baseline_lengths)).otherwise(
        F.array(F.col("phase").cast("int"))
    )
    cells = (
        cell_totals(plant_instant_totals(plant, windows), windows, cell_minutes)
        .repartition(*GAIN_KEY)
        .withColumn("baseline_minutes", F.explode(applicable_lengths))
        .withColumn("block_minutes", F.explode(F.lit(sorted(set(block_minutes)))))
        .withColumn("phase", F.when(in_phase(RESPONSE), RESPONSE).otherwise(BASELINE))
    )
    param_columns = ["baseline_minutes", "block_minutes"]
    keys = [*GAIN_KEY, *param_columns]
    return (
        sum_gains(scored_blocks(cells, keys, settings, "block_minutes"), keys, settings)
        .groupBy(*param_columns, "n_molino", "caso")
        .agg(F.count("*").alias("n_scored"), F.sum("gain").alias("total_gain"))
    )


def score_cleaned(plant: Plant) -> DataFrame:
    """Compare each gain with the gain from one reading per timestamp and forward-filled limits."""
    settings = plant.settings
    windows = Windows(slot_anchors(plant), **gain_spans(settings))
    forward_filled = plant.mills.describe(with_carried_limit(plant, windows), "tag")
    cleaned = (
        join_on_tag(forward_filled, lowest_thresholds(plant))
        .where(F.isnotnull("hl") & (F.col("value") > F.col("threshold")))
        .withColumns(
            {"n_readings": F.lit(1), "sum_tph": F.col("value"), "sum_hl": F.col("hl")}
        )
    )

    def compute_gains(instant_totals: DataFrame, prefix: str) -> DataFrame:
        gain_columns = [F.col(name).alias(prefix + name) for name in ("caso", "gain")]
        return score_instants(instant_totals, windows, settings).select(
            *GAIN_KEY, *gain_columns
        )

    reported_gains = compute_gains(plant_instant_totals(plant, windows), "")
    return reported_gains.join(compute_gains(cleaned, "cleaned_"), GAIN_KEY, "full")


def score_observed_time(plant: Plant) -> DataFrame:
    """Compare each gain with the gain prorated by each block's overlap with the response window."""
    settings = plant.settings
    block_start_ts = F.col("period")
    window = gain_spans(settings)[RESPONSE]
    overlap_seconds = seconds_between(
        F.greatest(block_start_ts, window.opens_at),
        F.least(block_start_ts + minutes(settings.block_minutes), window.closes_at),
    )
    return (
        scored_blocks(gain_cells(plant, slot_anchors(plant)), ANCHOR_COLUMNS, settings)
        .withColumn("hours", overlap_seconds / 3600)
        .groupBy(*ANCHOR_COLUMNS)
        .agg(
            F.sum("delta").alias("gain"),
            F.sum("hours").alias("observed_hours"),
            F.sum((F.col("mean_tph") - F.col("baseline")) * F.col("hours")).alias(
                "observed_gain"
            ),
        )
        .drop("run_at", "action_at")
    )


def robust_levels(plant: Plant, clip_mads: float = 2.0) -> DataFrame:
    """Compute Huber location estimates of the valid baseline and response readings, and their ratio."""
    windows = Windows(slot_anchors(plant), **gain_spans(plant.settings))
    keys = [*GAIN_KEY, "phase"]
    values = windows.join(weighted_values(plant, windows)).select(
        *keys, "value", "weight"
    )
    level_columns = [
        F.max(F.when(in_phase(phase), F.col("level"))).alias(f"{phase}_level")
        for phase in (BASELINE, RESPONSE)
    ]
    return (
        WeightedGroups.of(values, keys)
        .huber_levels(clip_mads)
        .groupBy(GAIN_KEY)
        .agg(*level_columns)
        .where(F.isnotnull("baseline_level") & F.isnotnull("response_level"))
        .withColumn("level_ratio", F.try_divide("response_level", "baseline_level"))
    )


def lift_curve(
    plant: Plant,
    before_minutes: int = 60,
    after_minutes: int = 240,
    step_minutes: int = 10,
) -> DataFrame:
    """Compute mean throughput lift over baseline per mill, case and time offset from the action."""
    settings = plant.settings
    in_curve_window = in_phase("curve")
    curve_span = Span(
        lookback("action_at", before_minutes).opens_at,
        lookahead("action_at", after_minutes).closes_at,
    )
    windows = Windows(
        slot_anchors(plant), **gain_spans(settings), curve=curve_span.without_end()
    )
    step_start = block_start("ts", "action_at", step_minutes)
    cell_start = F.when(in_curve_window, step_start).otherwise(
        period_start("ts", gain_cell_minutes(settings))
    )
    cells = materialize(
        windows.join(plant_instant_totals(plant, windows))
        .withColumn("cell", cell_start)
        .groupBy(*windows.keys, "cell")
        .agg(*sum_totals())
    )
    gains = score_cells(cells.where(~in_curve_window), GAIN_KEY, settings)
    offset = (seconds_between("action_at", "cell") / 60).cast("int")
    lift = F.col("sum_tph") / F.col("n_readings") - F.col("baseline")
    return (
        cells.where(in_curve_window)
        .join(gains, GAIN_KEY)
        .groupBy("n_molino", "caso", offset.alias("offset_minutes"))
        .agg(
            F.count("*").alias("n_slots"),
            F.avg(lift).alias("mean_lift"),
            F.stddev_samp(lift).alias("sd_lift"),
        )
    )


def every_run_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gains for every implemented run, not just the latest in each slot."""
    return score_every_run(Plant.from_folder(spark, data_dir))


def gain_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mill's total gain across baseline lengths and block widths."""
    return sweep(Plant.from_folder(spark, data_dir))


def cleaned_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of duplicate rows and missing limits on each gain."""
    return score_cleaned(Plant.from_folder(spark, data_dir))


def observed_time_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prorate gains by observed time, since the report can count one observed hour as two."""
    return score_observed_time(Plant.from_folder(spark, data_dir))


def robust_window_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return baseline and response throughput estimates that are robust to spikes and ramps."""
    return robust_levels(Plant.from_folder(spark, data_dir))


def response_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the throughput lift from one hour before an action to four hours after it."""
    return lift_curve(Plant.from_folder(spark, data_dir))
