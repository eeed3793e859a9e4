"""End-to-end ingestion job: load readings, corrections and actions, then update the report."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from millgain import schemas
from millgain.jobs.actions import CurrentActions
from millgain.jobs.corrections import ReadingHistory, is_valid_correction
from millgain.jobs.landing import ACCEPTED, QUARANTINE_SCHEMA, with_status
from millgain.jobs.refresh import StoredReport
from millgain.operators.merge import materialize_with_partitions
from millgain.operators.report import wide_report
from millgain.operators.schedule import Calendar, slot_anchors
from millgain.operators.scoring import anchors_affected_by, score
from millgain.sources.deliveries import FileBatches
from millgain.sources.plant import INPUTS, Plant
from millgain.sources.store import Store, by_month
from millgain.sources.workspace import materialize

log = logging.getLogger(__name__)

# Roles of the inputs that arrive incrementally.
FEEDS = ("readings", "late_readings", "actions")


class Delivery(NamedTuple):
    """A batch of feeds that arrived together. A feed with no data may be omitted and sent later under the same name."""

    name: str
    readings: DataFrame | None = None
    late_readings: DataFrame | None = None
    actions: DataFrame | None = None

    def checked(self) -> dict[str, DataFrame]:
        """Validate the supplied feeds and return them by role. Raises SchemaError on a missing or mistyped column."""
        feeds = {role: getattr(self, role) for role in FEEDS}
        return {
            role: schemas.conform_to_schema(
                df, INPUTS[role][1], f"{role} of {self.name}"
            )
            for role, df in feeds.items()
            if df is not None
        }


class Ingestion:
    """Keeps a plant's readings, actions and report consistent in one store.

    Each delivery updates all tables, including quarantine tables, atomically. The report is computed only
    from the stored readings and actions. The store tracks each slot's basis (its run and its mills' first
    actions), so only slots whose basis or readings changed are rescored, and only the day partitions
    they need are read.

    Args:
        plant: Supplies the settings, registry, catalog and runs to date. After changing anything other
            than the runs, ``refresh`` the report on ``stored_plant`` from the time the change takes effect.
    """

    def __init__(self, plant: Plant, store: Store) -> None:
        self._plant = plant
        self.store = store
        self.readings = ReadingHistory(store)
        self.rejected_readings = store.table("rejected_readings", QUARANTINE_SCHEMA)
        self.actions = CurrentActions(store)
        self.report = StoredReport(store, plant.mills)
        self._basis = store.table("report_basis", schemas.ANCHORS, by_month("slot"))

    @property
    def stored_plant(self) -> Plant:
        """The plant backed by the stored readings and actions, for use in other queries."""
        return self._plant.using(
            readings=self.readings.table, actions=self.actions.table
        )

    def ingest(self, delivery: Delivery) -> None:
        """Run a delivery through all stages. Ingestion is idempotent and independent of delivery order."""
        feeds = delivery.checked()
        with self.store.publishing():
            new_feeds = {
                role: df
                for role, df in feeds.items()
                if self.store.claim(f"ingested:{role}:{delivery.name}")
            }
            changed_keys = self.readings.table.read(partitions=()).select("ts", "tag")
            accepted = (
                self._screen(new_feeds["readings"]) if "readings" in new_feeds else None
            )
            if accepted is not None:
                changed_keys = changed_keys.union(accepted.select("ts", "tag"))
            if "late_readings" in new_feeds:
                self.readings.merge(new_feeds["late_readings"], delivery.name, accepted)
                changed_keys = changed_keys.union(
                    new_feeds["late_readings"]
                    .where(is_valid_correction())
                    .select("ts", "tag")
                )
            elif accepted is not None:
                self.readings.add(accepted)
            if "actions" in new_feeds:
                self.actions.merge(new_feeds["actions"], delivery.name)
            self._revise_report(changed_keys)

    def _screen(self, readings: DataFrame) -> DataFrame:
        """Return the valid readings and quarantine the rest with their rejection reason."""
        classified = with_status(readings, self._plant.catalog)
        self.rejected_readings.append(
            classified.where(classified["status"] != ACCEPTED)
        )
        return classified.where(classified["status"] == ACCEPTED).drop("status")

    def _revise_report(self, changed_readings: DataFrame) -> None:
        plant = self.stored_plant
        calendar = Calendar.of(plant)
        # Add a row with a null mill for each slot, so slots without actions are tracked too.
        slots = calendar.slots.select("slot", "run_at")
        basis = materialize(
            slot_anchors(plant, calendar).unionByName(slots, allowMissingColumns=True)
        )
        basis_diff = (
            basis.union(self._basis.read())
            .groupBy(basis.columns)
            .count()
            .where("count = 1")
        )
        affected_anchors = anchors_affected_by(changed_readings, plant, basis.dropna())
        stale_slots, months = materialize_with_partitions(
            self._basis,
            basis_diff.select("slot").union(affected_anchors.select("slot")).distinct(),
        )
        log.info("%d slots of the report are out of date", stale_slots.n_rows)
        if months:
            to_rescore = basis.join(stale_slots.for_join, "slot", "left_semi")
            self.report.revise(
                wide_report(
                    score(plant, to_rescore.dropna()),
                    to_rescore.where("n_molino IS NULL"),
                    plant.mills,
                )
            )
            self._basis.replace(
                basis.where(self._basis.partitioning.is_in(months)), months
            )


def ingest_to_report(
    spark: SparkSession, data_dir: str, n_deliveries: int = 2
) -> DataFrame:
    """Ingest a plant's readings, corrections and actions in several deliveries and return the report."""
    plant = Plant.from_folder(spark, data_dir)
    store_path = Store.scratch(spark, "ingestion").path
    feeds = {role: FileBatches(getattr(plant, role), n_deliveries) for role in FEEDS}
    for batch_id in range(n_deliveries):
        delivery = Delivery(
            str(batch_id), **{role: feed.read(batch_id) for role, feed in feeds.items()}
        )
        Ingestion(plant, Store(spark, store_path)).ingest(delivery)
    return StoredReport(Store(spark, store_path), plant.mills).read()
