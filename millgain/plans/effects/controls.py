"""Compare gains with untreated controls: a previous-day placebo, idle mills and matched slots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millgain.functions.clock import minutes
from millgain.operators.schedule import all_mill_anchors, slot_anchors
from millgain.operators.scoring import (
    BASELINE,
    GAIN_KEY,
    RESPONSE,
    cell_totals,
    gain_spans,
    in_phase,
    mean_of_cells,
    reading_weighted_mean,
    score,
)
from millgain.operators.totals import plant_instant_totals
from millgain.operators.windows import Windows, lookahead
from millgain.settings import MINUTES_PER_DAY
from millgain.sources.plant import Plant
from millgain.sources.workspace import materialize

# Baseline distances that are equal when rounded to this many decimal places count as ties.
MATCH_DECIMALS = 6


def compare_with_placebo(
    plant: Plant, shift_minutes: int = MINUTES_PER_DAY
) -> DataFrame:
    """Compare each mill's gains with placebo gains from the same formula applied ``shift_minutes`` earlier."""
    is_placebo = F.col("is_placebo")
    shift = minutes(shift_minutes) * is_placebo.cast("int")
    anchors = (
        slot_anchors(plant)
        .withColumn("is_placebo", F.explode(F.lit([False, True])))
        .withColumns({name: F.col(name) - shift for name in ("run_at", "action_at")})
    )
    excess = F.col("gain") - F.col("placebo")
    return (
        score(plant, anchors)
        .groupBy(GAIN_KEY)
        .agg(
            F.max(F.when(~is_placebo, F.col("gain"))).alias("gain"),
            F.max(F.when(is_placebo, F.col("gain"))).alias("placebo"),
        )
        .where(excess.isNotNull())
        .groupBy("n_molino")
        .agg(
            F.count("*").alias("n_pairs"),
            F.avg("gain").alias("mean_gain"),
            F.avg("placebo").alias("mean_placebo"),
            F.avg(excess).alias("mean_excess"),
            (F.stddev_samp(excess) / F.sqrt(F.count("*"))).alias("std_error"),
        )
    )


def compare_with_idle_mills(plant: Plant) -> DataFrame:
    """Compare each treated mill's relative change with that of mills that did not act on the same run.

    Every mill has one baseline window per slot. An idle mill also has a response window for each
    ``actor`` in the slot, so the fan-out per reading is bounded by the number of registered mills.
    """
    settings = plant.settings
    mill = F.col("n_molino")
    has_action = F.isnotnull("action_at")
    idle_mills = F.collect_list(F.when(~has_action, mill)).over(
        Window.partitionBy("slot")
    )
    mill_anchors = materialize(all_mill_anchors(plant).withColumn("idle", idle_mills))
    response_anchors = mill_anchors.where(has_action).select(
        "slot",
        "action_at",
        mill.alias("actor"),
        F.explode(F.array_append("idle", mill)).alias("n_molino"),
    )
    anchors = response_anchors.unionByName(
        mill_anchors.select(*GAIN_KEY, "run_at"), allowMissingColumns=True
    )
    windows = Windows(anchors, **gain_spans(settings))
    is_treated = mill == F.col("actor")
    ratio = F.col("ratio")
    return (
        cell_totals(
            plant_instant_totals(plant, windows), windows, settings.bucket_minutes
        )
        .withColumn(
            "baseline", mean_of_cells(BASELINE).over(Window.partitionBy(GAIN_KEY))
        )
        .where(in_phase(RESPONSE) & F.isnotnull("baseline"))
        .groupBy(*GAIN_KEY, "actor", "baseline")
        .agg(F.try_divide(reading_weighted_mean(RESPONSE), "baseline").alias("ratio"))
        .groupBy("slot", "actor")
        .agg(
            F.max(F.when(is_treated, ratio)).alias("own_ratio"),
            F.count_if(~is_treated).alias("n_controls"),
            F.avg(F.when(~is_treated, ratio)).alias("control_ratio"),
            F.max(F.when(is_treated, F.col("baseline"))).alias("baseline"),
        )
        .where(F.isnotnull("own_ratio"))
        .withColumn(
            "net_tph", (F.col("own_ratio") - F.col("control_ratio")) * F.col("baseline")
        )
        .withColumnRenamed("actor", "n_molino")
        .drop("baseline")
    )


def levels_around_runs(plant: Plant, after_minutes: int = 120) -> DataFrame:
    """Compute throughput before and after each chosen run, for mills with readings in both windows.

    Both windows are anchored at the run, so mills that ``acted`` and mills that did not are comparable.
    ``before`` and ``after`` are per-reading means; ``baseline`` is the report's mean of bucket means.
    """
    anchors = all_mill_anchors(plant).select(
        *GAIN_KEY, "run_at", F.isnotnull("action_at").alias("acted")
    )
    windows = Windows(
        anchors,
        baseline=gain_spans(plant.settings)[BASELINE],
        response=lookahead("run_at", after_minutes).without_start(),
    )
    return (
        cell_totals(
            plant_instant_totals(plant, windows), windows, plant.settings.bucket_minutes
        )
        .groupBy(*GAIN_KEY, "acted")
        .agg(
            mean_of_cells(BASELINE).alias("baseline"),
            reading_weighted_mean(BASELINE).alias("before"),
            reading_weighted_mean(RESPONSE).alias("after"),
        )
        .where(F.isnotnull("before") & F.isnotnull("after"))
    )


def match_nearest_controls(treated: DataFrame, controls: DataFrame) -> DataFrame:
    """Add a ``control`` struct to each treated row by nearest-neighbour matching on baseline within its mill.

    Both inputs must have at most one row per slot and mill. When sorted by baseline, the nearest control
    is the previous or next one. Ties fall in the same or an adjacent bin at ``MATCH_DECIMALS`` precision,
    so they are fetched with an equi-join and broken by earliest slot.
    """
    baseline = F.col("baseline")
    candidates = (
        controls.groupBy("n_molino", baseline)
        .agg(F.min(F.struct("slot", "baseline", "rise_tph")).alias("control"))
        .withColumn("step", F.rint(baseline * 10**MATCH_DECIMALS))
    )
    asc_window, desc_window = (
        Window.partitionBy("n_molino").orderBy(order)
        for order in (baseline.asc(), baseline.desc())
    )
    candidate_bins = [
        F.col(side) + offset for side in ("below", "above") for offset in (-1, 0, 1)
    ]
    distance = F.round(F.abs(baseline - F.col("control.baseline")), MATCH_DECIMALS)
    sort_key = F.when(distance.isNotNull(), F.struct(distance, "control.slot"))
    return (
        treated.unionByName(candidates.drop("control"), allowMissingColumns=True)
        .withColumns(
            {
                "below": F.max("step").over(asc_window),
                "above": F.min("step").over(desc_window),
            }
        )
        .where(F.isnotnull("slot"))
        .withColumn("step", F.explode(F.array_distinct(F.array(*candidate_bins))))
        .join(candidates.drop("baseline"), ["n_molino", "step"], "left")
        .groupBy(treated.columns)
        .agg(F.min_by("control", sort_key).alias("control"))
    )


def compare_with_matched_slots(plant: Plant) -> DataFrame:
    """Compare each treated mill's throughput change with its change in the idle slot with the nearest baseline."""
    levels = materialize(levels_around_runs(plant))
    columns = [
        *GAIN_KEY,
        "baseline",
        (F.col("after") - F.col("baseline")).alias("rise_tph"),
    ]
    treated, controls = (
        levels.where(F.col("acted") == flag).select(columns) for flag in (True, False)
    )
    return match_nearest_controls(treated, controls).select(
        *treated.columns,
        *[
            F.col("control")[name].alias(f"control_{name}")
            for name in ("slot", "baseline", "rise_tph")
        ],
        (F.col("rise_tph") - F.col("control.rise_tph")).alias("net_tph"),
    )


def placebo_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare gains with placebo gains computed at the same times one day earlier."""
    return compare_with_placebo(Plant.from_folder(spark, data_dir))


def control_adjusted_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each gain for the plant-wide change observed at idle mills over the same period."""
    return compare_with_idle_mills(Plant.from_folder(spark, data_dir))


def matched_control_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each throughput change for the mean reversion the same mill showed from a similar baseline."""
    return compare_with_matched_slots(Plant.from_folder(spark, data_dir))
