"""Backfill the stored report over the full run history in resumable chunks."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millgain.functions.clock import moment
from millgain.jobs.refresh import StoredReport, working_copy
from millgain.operators.report import wide_report
from millgain.operators.schedule import Calendar
from millgain.operators.scoring import slot_gains
from millgain.sources.plant import Plant
from millgain.sources.store import Store

FINISHED = "finished"


def build_report_for_range(
    plant: Plant, calendar: Calendar, start: datetime, end: datetime
) -> DataFrame:
    """Build the report rows for slots from ``start`` (inclusive) to ``end`` (exclusive).

    The calendar covers the full history, so the last slot in the range is not mistaken for the
    open slot. Only readings near the range's windows are scanned.
    """

    def is_in_range(column: str) -> Column:
        return (F.col(column) >= moment(start)) & (F.col(column) < moment(end))

    gains_df = slot_gains(
        plant.using(actions=plant.actions.where(is_in_range("created_at"))), calendar
    )
    return wide_report(gains_df, calendar.slots.where(is_in_range("slot")), plant.mills)


def backfill(
    plant: Plant,
    target: StoredReport,
    name: str = "initial",
    n_stretches: int = 3,
    stop_after: int | None = None,
) -> bool:
    """Overwrite all stored slots from the first run's slot onward, and return whether the backfill is complete.

    Each chunk is committed atomically with a progress checkpoint keyed by ``name``.
    After any interruption, calling this again resumes from that checkpoint.

    Args:
        name: Identifies the backfill. A new name restarts from the beginning.
        n_stretches: Number of equal chunks to split the history into.
        stop_after: Maximum number of chunks to commit in this call, to fit a maintenance window.
    """
    if n_stretches < 1:
        raise ValueError(f"n_stretches must be positive, got {n_stretches}")
    store = target.store
    checkpoint_key = f"backfill:{name}"
    if store.marks.get(checkpoint_key) == FINISHED:
        return True
    calendar = Calendar.of(plant)
    if calendar.first_slot is None:
        return True

    slot_duration = timedelta(minutes=plant.settings.slot_minutes)
    chunk_duration = slot_duration * math.ceil(
        (calendar.open_slot - calendar.first_slot) / slot_duration / n_stretches
    )
    n_committed = 0
    while store.marks.get(checkpoint_key) != FINISHED and n_committed != stop_after:
        start = datetime.fromisoformat(
            store.marks.get(checkpoint_key, calendar.first_slot.isoformat())
        )
        end = start + chunk_duration
        is_last = end >= calendar.open_slot
        with store.publishing():
            report_df = build_report_for_range(plant, calendar, start, end)
            target.replace_from(start, report_df, end=None if is_last else end)
            store.marks[checkpoint_key] = FINISHED if is_last else end.isoformat()
        n_committed += 1
    return store.marks.get(checkpoint_key) == FINISHED


def backfill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill one chunk, resume from the stored checkpoint, and return the resulting report."""
    plant = Plant.from_folder(spark, data_dir)
    target = working_copy(plant, data_dir)
    backfill(plant, target, stop_after=1)
    reopened_report = StoredReport(Store(spark, target.store.path), plant.mills)
    backfill(plant, reopened_report)
    return reopened_report.read()
