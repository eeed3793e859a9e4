"""Stages that select the run used to score each slot and find when each mill acted on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millgain.functions.clock import minutes
from millgain.operators import schedule
from millgain.operators.schedule import Calendar
from millgain.sources.plant import Plant

ACTION_DETAILS = ("id", "updated_at", "n_molino", "val_actual", "description")


def distinct_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct run timestamps. The recommender writes many rows per run."""
    return schedule.distinct_runs(Plant.from_folder(spark, data_dir).runs)


def run_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all runs in time order. ``implemented_at`` is null for runs that were not acted on."""
    plant = Plant.from_folder(spark, data_dir)
    return schedule.ordered_schedule(schedule.run_schedule(plant.runs, plant.actions))


def latest_run_per_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return run counts and the latest implemented run per slot with runs, including the open slot."""
    plant = Plant.from_folder(spark, data_dir)
    runs = schedule.run_schedule(plant.runs, plant.actions)
    return schedule.latest_run_per_slot(runs, plant.settings.slot_minutes)


def slot_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous series of closed slots, each with its end time and selected run."""
    plant = Plant.from_folder(spark, data_dir)
    next_slot = F.col("slot") + minutes(plant.settings.slot_minutes)
    return Calendar.of(plant).slots.select(
        "slot", next_slot.alias("next_slot"), "run_at"
    )


def eligible_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every action eligible for scoring, whether or not its run is selected."""
    actions = Plant.from_folder(spark, data_dir).actions
    return schedule.eligible_actions(actions).select("created_at", *ACTION_DETAILS)


def lookup_mills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the actions of registered mills with the mill's report label and throughput tag."""
    plant = Plant.from_folder(spark, data_dir)
    return schedule.lookup_mills(plant.actions, plant.mills)


def slot_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eligible actions of each slot's selected run, as logged."""
    plant = Plant.from_folder(spark, data_dir)
    selected_actions = Calendar.of(plant).of_chosen_runs(
        schedule.eligible_actions(plant.actions)
    )
    return selected_actions.select("slot", "run_at", *ACTION_DETAILS)


def first_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time of each registered mill's first action on each slot's selected run."""
    plant = Plant.from_folder(spark, data_dir)
    anchors = schedule.lookup_mills(schedule.slot_anchors(plant), plant.mills)
    return anchors.select("slot", "n_molino", "label", "tag", "run_at", "action_at")
