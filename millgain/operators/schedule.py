"""Build the run schedule and per-mill scoring anchors from the run and action logs."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millgain.functions.clock import minutes, moment, period_start
from millgain.functions.rules import is_eligible
from millgain.functions.sql import alias_columns, time_literal
from millgain.operators.joins import materialize_with_stats
from millgain.sources.plant import Plant
from millgain.sources.registry import Mills

ANCHOR_COLUMNS = ("slot", "n_molino", "run_at", "action_at")
SLOTS_PER_TASK = 10_000


def run_span(plant: Plant) -> tuple[datetime | None, datetime | None]:
    """Return the earliest and latest run timestamps."""
    return tuple(plant.runs.agg(F.min("created_at"), F.max("created_at")).first())


def runs_since(log_df: DataFrame, start: datetime) -> DataFrame:
    """Filter a run or action log to runs at or after ``start``."""
    return log_df.where(f"created_at >= {time_literal(start)}")


def distinct_runs(log_df: DataFrame) -> DataFrame:
    """Return a log's distinct non-null run timestamps as ``run_at``."""
    return log_df.select(F.col("created_at").alias("run_at")).dropna().distinct()


def run_events(runs: DataFrame, actions: DataFrame) -> DataFrame:
    """Union the run and action logs into events with ``run_at``, ``is_run`` and ``has_action``.

    Action events also include ``n_molino`` and, if the action is eligible, ``updated_at``.
    """
    run_rows = runs.selectExpr(
        "created_at AS run_at", "true AS is_run", "false AS has_action"
    )
    action_rows = actions.withColumn(
        "updated_at", F.when(is_eligible(), F.col("updated_at"))
    ).selectExpr(
        "created_at AS run_at",
        "false AS is_run",
        "true AS has_action",
        "n_molino",
        "updated_at",
    )
    return run_rows.unionByName(action_rows, allowMissingColumns=True).where(
        "run_at IS NOT NULL"
    )


def merge_run_events(events: DataFrame) -> DataFrame:
    """Aggregate events to one row per ``run_at``. Duplicates are combined map-side, before the shuffle."""
    return events.groupBy("run_at").agg(
        *alias_columns(is_run="any(is_run)", has_action="any(has_action)")
    )


def schedule_from_events(merged_events: DataFrame) -> DataFrame:
    """Select the runs from merged events, setting ``implemented_at`` to ``run_at`` for runs with an action."""
    return merged_events.where("is_run").selectExpr(
        "run_at", "if(has_action, run_at, NULL) AS implemented_at"
    )


def run_schedule(runs: DataFrame, actions: DataFrame) -> DataFrame:
    """Return one row per run, marked as implemented if it has any action, eligible or not."""
    return schedule_from_events(merge_run_events(run_events(runs, actions)))


def ordered_schedule(schedule: DataFrame) -> DataFrame:
    """Sort a schedule by run time for display. No operator depends on row order."""
    return schedule.orderBy("run_at")


def latest_run_per_slot(schedule: DataFrame, slot_minutes: int) -> DataFrame:
    """Return the run counts and latest implemented run for each non-empty slot."""
    aggregates = alias_columns(
        n_runs="count(*)",
        n_implemented="count(implemented_at)",
        run_at="max(implemented_at)",
    )
    return schedule.groupBy(period_start("run_at", slot_minutes).alias("slot")).agg(
        *aggregates
    )


def slot_spine(
    spark: SparkSession, start: datetime | None, end: datetime | None, slot_minutes: int
) -> DataFrame:
    """Generate one row per ``slot`` in ``[start, end)``, or no rows if either bound is None."""
    n_slots = (
        max((end - start) // timedelta(minutes=slot_minutes), 0) if start and end else 0
    )
    slot = moment(start) + minutes(slot_minutes) * F.col("id")
    return spark.range(0, n_slots, numPartitions=1 + n_slots // SLOTS_PER_TASK).select(
        slot.alias("slot")
    )


def fill_slot_gaps(slots: DataFrame, spine: DataFrame) -> DataFrame:
    """Left-join ``slots`` onto ``spine``, leaving the other columns null for missing slots."""
    return spine.join(slots, "slot", "left")


def closed_slots(slots: DataFrame, open_slot: datetime | None) -> DataFrame:
    """Filter to slots before ``open_slot``, which cannot be scored yet because a later run may supersede its run."""
    return slots.where(f"slot < {time_literal(open_slot)}")


class Calendar:
    """The slots of a run history and the run chosen to score each one.

    Attributes:
        first_slot: The slot of the earliest run, or None if there are no runs.
        open_slot: The slot of the latest run, which is excluded from the calendar.
    """

    def __init__(self, slots_with_runs: DataFrame, slot_minutes: int) -> None:
        self._with_runs = materialize_with_stats(
            slots_with_runs, first="min(slot)", last="max(slot)"
        )
        self._slot_minutes = slot_minutes
        self.first_slot: datetime | None = self._with_runs.figures["first"]
        self.open_slot: datetime | None = self._with_runs.figures["last"]

    @classmethod
    def of(cls, plant: Plant) -> Calendar:
        """Build a calendar from a plant's run and action logs."""
        slot_minutes = plant.settings.slot_minutes
        return cls(
            latest_run_per_slot(run_schedule(plant.runs, plant.actions), slot_minutes),
            slot_minutes,
        )

    @property
    def slots(self) -> DataFrame:
        """All closed slots. ``run_at`` is null if no run was implemented; ``n_runs`` is null if there were no runs."""
        spark = self._with_runs.frame.sparkSession
        spine = slot_spine(spark, self.first_slot, self.open_slot, self._slot_minutes)
        return fill_slot_gaps(self._with_runs.for_join, spine)

    @property
    def chosen_runs(self) -> DataFrame:
        """The ``slot`` and ``run_at`` of each closed slot that has an implemented run."""
        return (
            closed_slots(self._with_runs.frame, self.open_slot)
            .select("slot", "run_at")
            .dropna()
        )

    def of_chosen_runs(self, actions: DataFrame) -> DataFrame:
        """Inner-join actions to ``chosen_runs`` on ``run_at``, adding each run's ``slot``."""
        actions_by_run = actions.withColumnRenamed("created_at", "run_at")
        chosen_runs = closed_slots(self._with_runs.for_join, self.open_slot).select(
            "slot", "run_at"
        )
        return actions_by_run.join(chosen_runs, "run_at")


def eligible_actions(actions: DataFrame) -> DataFrame:
    """Filter to actions whose mill was not already within limits."""
    return actions.where(is_eligible())


def lookup_mills(df: DataFrame, mills: Mills) -> DataFrame:
    """Filter to registered mills and add each mill's ``label`` and ``tag``."""
    return mills.describe(mills.registered(df), "label", "tag")


def applied_actions(actions: DataFrame, mills: Mills) -> DataFrame:
    """Filter to eligible actions of registered mills that reference a run and were applied."""
    registered_actions = mills.registered(eligible_actions(actions))
    return registered_actions.where("created_at IS NOT NULL AND updated_at IS NOT NULL")


def first_action(actions: DataFrame, *keys: str) -> DataFrame:
    """Return the earliest ``updated_at`` in each group as ``action_at``."""
    return actions.groupBy(*keys).agg(*alias_columns(action_at="min(updated_at)"))


def run_anchors(plant: Plant) -> DataFrame:
    """Return each mill's first action on each run as ``n_molino``, ``run_at`` and ``action_at``.

    Runs come from the action log and may be missing from the recommender's run log.
    """
    applied = applied_actions(plant.actions, plant.mills)
    return first_action(
        applied.withColumnRenamed("created_at", "run_at"), "n_molino", "run_at"
    )


def slot_anchors(plant: Plant, calendar: Calendar | None = None) -> DataFrame:
    """Return each mill's first action on each slot's chosen run as ``ANCHOR_COLUMNS``."""
    calendar = calendar or Calendar.of(plant)
    applied = calendar.of_chosen_runs(applied_actions(plant.actions, plant.mills))
    return first_action(applied, "slot", "n_molino", "run_at")


def all_mill_anchors(plant: Plant) -> DataFrame:
    """Return ``slot_anchors`` plus rows with a null ``action_at`` for mills that did not act on the run."""
    calendar = Calendar.of(plant)
    applied = calendar.of_chosen_runs(applied_actions(plant.actions, plant.mills))
    all_mill_runs = plant.mills.for_each_mill(calendar.chosen_runs)
    candidates = applied.unionByName(all_mill_runs, allowMissingColumns=True)
    return first_action(candidates, "slot", "n_molino", "run_at")
