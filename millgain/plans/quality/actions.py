"""Audits of the action log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millgain.functions.clock import period_start
from millgain.functions.text import explode_matching_conditions
from millgain.operators.joins import materialize_with_stats
from millgain.operators.schedule import (
    applied_actions,
    merge_run_events,
    run_events,
    slot_anchors,
)
from millgain.operators.scoring import (
    BASELINE,
    GAIN_KEY,
    RESPONSE,
    gain_spans,
    in_phase,
)
from millgain.operators.windows import Span, Windows, lookahead, lookback
from millgain.sources.plant import Plant
from millgain.sources.workspace import materialize

NEARBY_MINUTES = 60


def find_action_defects(plant: Plant) -> DataFrame:
    """Return one row per action and ``defect``.

    Duplicate ids and unknown runs are found by aggregation and joined back, to avoid skew when an
    id or a run has a very large number of rows.
    """
    actions = plant.actions
    duplicate_ids = (
        actions.dropna(subset="id").groupBy("id").count().where(F.col("count") > 1)
    )
    unknown_runs = merge_run_events(run_events(plant.runs, actions)).where(
        ~F.col("is_run")
    )
    defects = explode_matching_conditions(
        no_id=F.isnull("id"),
        repeated_id=F.isnotnull("count"),
        no_run_time=F.isnull("created_at"),
        unknown_run=F.isnotnull("run_at"),
        unknown_mill=F.isnull("label"),
        not_applied=F.isnull("updated_at"),
        applied_before_run=F.col("updated_at") < F.col("created_at"),
    )
    return (
        plant.mills.describe(actions, "label")
        .join(materialize_with_stats(duplicate_ids).for_join, "id", "left")
        .join(
            materialize_with_stats(unknown_runs).for_join,
            F.col("created_at") == F.col("run_at"),
            "left",
        )
        .select("id", "created_at", "updated_at", "n_molino", defects.alias("defect"))
    )


def _nearby_other_run_actions(
    plant: Plant, anchors: DataFrame, actions: DataFrame
) -> DataFrame:
    """Count other runs acted on in each anchor's windows and find the closest nearby other-run actions."""
    nearby_span = Span(
        lookback("action_at", NEARBY_MINUTES).opens_at,
        lookahead("action_at", NEARBY_MINUTES).closes_at,
    )
    windows = Windows(anchors, **gain_spans(plant.settings), nearby=nearby_span)
    ts, action_at = F.col("ts"), F.col("action_at")
    return (
        windows.join(actions)
        .where(F.col("created_at") != F.col("run_at"))
        .groupBy(*GAIN_KEY, "created_at")
        .agg(
            F.max(in_phase(BASELINE)).alias("in_baseline"),
            F.max(in_phase(RESPONSE)).alias("in_response"),
            F.max(F.when(ts < action_at, ts)).alias("near_previous"),
            F.min(F.when(ts > action_at, ts)).alias("near_next"),
        )
        .groupBy(GAIN_KEY)
        .agg(
            F.count_if("in_baseline").alias("n_baseline_runs"),
            F.count_if("in_response").alias("n_response_runs"),
            F.max("near_previous").alias("near_previous"),
            F.min("near_next").alias("near_next"),
        )
    )


def _distant_other_run_actions(anchors: DataFrame, actions: DataFrame) -> DataFrame:
    """Find each anchor's previous and next action from another run; exact when none is nearby.

    For an anchor in a different clock hour, only three of an hour's actions can be the closest: the
    last, the first, and the first from a different run than that one. Only these candidates are
    sorted with the anchors.
    """
    hourly_actions = actions.withColumn("hour", period_start("ts", NEARBY_MINUTES))
    last_actions = hourly_actions.groupBy("n_molino", "hour").agg(
        F.max("ts").alias("ts"), F.max_by("created_at", "ts").alias("created_at")
    )
    row_number = F.row_number().over(
        Window.partitionBy("hour", "n_molino").orderBy("ts", "created_at")
    )
    first_actions = (
        hourly_actions.groupBy("n_molino", "hour", "created_at")
        .agg(F.min("ts").alias("ts"))
        .withColumn("place", row_number)
        .where(F.col("place") <= 2)
        .drop("place")
    )
    timeline = first_actions.unionByName(last_actions).unionByName(
        anchors.withColumnRenamed("action_at", "ts"), allowMissingColumns=True
    )

    # Anchors have a null created_at and sort first on ties, so their frames exclude simultaneous actions.
    preceding_window, following_window = (
        Window.partitionBy("n_molino")
        .orderBy(order, F.asc_nulls_first("created_at"))
        .rowsBetween(Window.unboundedPreceding, -1)
        for order in (F.asc("ts"), F.desc("ts"))
    )
    run_time = F.col("created_at")
    action_time = F.when(F.isnotnull("created_at"), F.col("ts"))
    with_adjacent_actions = timeline.withColumns(
        {
            # An anchor is its run's first action, so any earlier action belongs to another run.
            "far_previous": F.max(action_time).over(preceding_window),
            "next_at": F.min(action_time).over(following_window),
            "next_run": F.last(run_time, ignorenulls=True).over(following_window),
        }
    )
    next_run_change_at = F.min(
        F.when(run_time != F.col("next_run"), F.col("next_at"))
    ).over(following_window)
    far_next = F.when(F.col("next_run") != F.col("run_at"), F.col("next_at"))
    return with_adjacent_actions.select(
        *GAIN_KEY,
        "far_previous",
        far_next.otherwise(next_run_change_at).alias("far_next"),
    ).where(F.col("slot").isNotNull())


def find_confounding_actions(plant: Plant) -> DataFrame:
    """Return overlapping run counts and the closest other-run actions per slot and mill that acted."""
    anchors = materialize(slot_anchors(plant))
    actions = applied_actions(plant.actions, plant.mills).select(
        "n_molino", "created_at", F.col("updated_at").alias("ts")
    )
    return (
        _distant_other_run_actions(anchors, actions)
        .join(_nearby_other_run_actions(plant, anchors, actions), GAIN_KEY, "left")
        .fillna(0, ["n_baseline_runs", "n_response_runs"])
        .select(
            *GAIN_KEY,
            "n_baseline_runs",
            "n_response_runs",
            F.greatest("near_previous", "far_previous").alias("previous_action_at"),
            F.least("near_next", "far_next").alias("next_action_at"),
        )
    )


def action_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find action log defects that cause the report to skip or misattribute actions."""
    return find_action_defects(Plant.from_folder(spark, data_dir))


def overlapping_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each gain's windows for confounding actions from other runs."""
    return find_confounding_actions(Plant.from_folder(spark, data_dir))
