"""Add columns for newly registered mills to the stored report and backfill their history."""

from __future__ import annotations

import logging
from collections.abc import Collection

from millgain.jobs.refresh import StoredReport
from millgain.operators.joins import materialize_with_stats
from millgain.operators.report import build_report
from millgain.sources.plant import Plant
from millgain.sources.registry import MillRegistry

log = logging.getLogger(__name__)


def onboard_mills(
    plant: Plant, target: StoredReport, force_mills: Collection[int] = ()
) -> list[int]:
    """Add and backfill columns for registered mills missing from the stored report; return their numbers.

    Each stored row gets the values computed for its slot, or nulls if the computed report has no such slot.
    No rows are added or removed, and other columns are unchanged, even for deregistered mills. Only the new
    mills' signals are read. Schema and data are published atomically, so a failure changes nothing.

    Args:
        force_mills: Mills to backfill even if their columns exist, e.g. because a refresh already added them.
    """
    stored_columns = {
        name.lower() for name in target.store.stored_schema(target.table.name).names
    }
    mill_numbers = {
        mill
        for name, mill, _ in plant.mills.measures
        if name not in stored_columns or mill in force_mills
    }
    if mill_numbers:
        log.info("filling in the history of mills %s", sorted(mill_numbers))
        new_mills = MillRegistry(
            mill for mill in plant.mills if mill.n_molino in mill_numbers
        )
        history = materialize_with_stats(build_report(plant.using(mills=new_mills)))
        existing_report = target.read().drop(
            *(name for name, _, _ in new_mills.measures)
        )
        target.table.replace(existing_report.join(history.for_join, "slot", "left"))
    return sorted(mill_numbers)
