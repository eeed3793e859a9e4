"""Streaming jobs that incrementally update each slot's selected run and the gain report."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millgain.functions.clock import day_of, moment, period_start
from millgain.jobs.refresh import StoredReport
from millgain.operators import schedule
from millgain.operators.catalog import ROLE_COLUMNS, grinding_catalog
from millgain.operators.joins import join_on_tag
from millgain.operators.merge import materialize_with_partitions
from millgain.operators.report import wide_report
from millgain.operators.scoring import anchors_affected_by, gain_spans, score
from millgain.operators.windows import explode_windows
from millgain.schemas import ANCHORS, DATE, FLAG, LONG, READINGS, TIME, build_schema
from millgain.sources.plant import Plant
from millgain.sources.store import Store, by_day
from millgain.sources.workspace import materialize
from millgain.streaming.job import StreamingJob
from millgain.streaming.replay import replay

LOG_SCHEMA = build_schema(
    run_at=TIME, n_molino=LONG, is_run=FLAG, has_action=FLAG, updated_at=TIME
)
SLOT_SCHEMA = build_schema(slot=TIME, n_runs=LONG, n_implemented=LONG, run_at=TIME)
WATCH_SCHEMA = build_schema(ANCHORS, watched_on=DATE)

HISTORY_MARK = "history"

# The slots of the earliest and latest runs. The report covers this range, excluding the end.
SlotSpan = tuple[datetime | None, datetime | None]


class SlotRunsJob(StreamingJob):
    """Maintains each slot's run counts and selected run.

    The run and action logs are aggregated into one table, partitioned by run date. An action can
    therefore arrive before its run or long after it, and only that day's slots are recomputed.
    """

    feeds = ("runs", "actions")

    def __init__(self, plant: Plant, store: Store) -> None:
        super().__init__(plant, store)
        self.log = store.table("run_log", LOG_SCHEMA, by_day("run_at"))
        self.slots = store.table("slots", SLOT_SCHEMA, by_day("slot"))

    def prepare(self, streaming_plant: Plant) -> DataFrame:
        return schedule.run_events(streaming_plant.runs, streaming_plant.actions)

    def absorb(self, batch: DataFrame) -> None:
        self.record(batch)

    def record(self, events: DataFrame) -> list[str]:
        """Append a batch of run events, recompute their days' slots and return the affected days."""
        affected_days = self.log.append(
            events.groupBy("run_at", "n_molino").agg(
                F.max("is_run").alias("is_run"),
                F.max("has_action").alias("has_action"),
                F.min("updated_at").alias("updated_at"),
            )
        )
        if affected_days:
            runs = schedule.schedule_from_events(
                schedule.merge_run_events(self.log.read(affected_days))
            )
            slots = schedule.latest_run_per_slot(runs, self.plant.settings.slot_minutes)
            self.slots.replace(slots, affected_days)
        return affected_days

    def span(self) -> SlotSpan:
        """Return the first slot and the open (latest) slot, reading only the first and last partitions."""
        days = self.slots.partitions
        return tuple(
            self.slots.read(days[:1] + days[-1:])
            .agg(F.min("slot"), F.max("slot"))
            .first()
        )

    def read(self) -> DataFrame:
        return self.slots.read()


class GainReportJob(StreamingJob):
    """Maintains the gain report incrementally, replacing the scheduled refresh without its lookback limit.

    Each batch updates the slots of its runs and actions and the slots whose windows contain one of
    its readings, and adds the slots it closes. No other slot is reread or recomputed: scored anchors
    are indexed by the days their windows cover, so late readings can be matched to them.
    When opened on the scheduled refresh's store, the job resumes that report and preserves its other slots.
    """

    feeds = ("readings", "runs", "actions")

    def __init__(self, plant: Plant, store: Store) -> None:
        super().__init__(plant, store)
        self._slot_runs = SlotRunsJob(plant, store)
        self._readings = store.table("readings", READINGS, by_day("ts"))
        self._watched = store.table(
            "watched_anchors", WATCH_SCHEMA, by_day("watched_on")
        )
        self._report = StoredReport(store, plant.mills)

    def take_over(self) -> None:
        """Run a one-time backfill from the plant's tables to load the history that precedes the streams.

        Required when resuming a report from the scheduled refresh, unless the streams start with that
        history. Otherwise an old slot could be recomputed from late-arriving rows alone.
        """
        with self.store.publishing():
            if HISTORY_MARK not in self.store.marks:
                self.absorb(self.prepare(self.plant))
                self.store.marks[HISTORY_MARK] = True

    def prepare(self, streaming_plant: Plant) -> DataFrame:
        tags = grinding_catalog(streaming_plant).select(
            F.explode(F.array(*ROLE_COLUMNS.values())).alias("tag")
        )
        readings = join_on_tag(
            streaming_plant.readings.where(F.isnotnull("ts")), tags, "left_semi"
        )
        return readings.unionByName(
            self._slot_runs.prepare(streaming_plant), allowMissingColumns=True
        )

    def absorb(self, batch: DataFrame) -> None:
        readings = batch.where(F.isnotnull("ts")).select(READINGS.names)
        events = batch.where(F.isnotnull("run_at"))
        affected_anchors = anchors_affected_by(
            readings, self.plant, self._watched.read(self._readings.append(readings))
        )
        old_span = self._slot_runs.span()
        new_span = (
            self._slot_runs.span() if self._slot_runs.record(events) else old_span
        )
        event_slots = events.select(
            period_start("run_at", self.plant.settings.slot_minutes)
        )
        affected_slots = affected_anchors.select("slot").union(event_slots)
        stale_slots, days = materialize_with_partitions(
            self._slot_runs.slots, self._outdated(affected_slots, old_span, new_span)
        )
        if days:
            self._revise(
                schedule.fill_slot_gaps(
                    self._slot_runs.slots.read(days), stale_slots.frame
                ),
                days,
            )

    def read(self) -> DataFrame:
        return self._report.read()

    def _outdated(
        self, affected_slots: DataFrame, old_span: SlotSpan, new_span: SlotSpan
    ) -> DataFrame:
        """Return the report slots affected by a batch, plus the slots it adds at either end of the report."""
        spark = self.plant.spark
        slot_minutes = self.plant.settings.slot_minutes
        first_slot, open_slot = new_span
        old_first, old_open = (slot or first_slot for slot in old_span)
        prepended_slots = schedule.slot_spine(
            spark, first_slot, old_first, slot_minutes
        )
        appended_slots = schedule.slot_spine(spark, old_open, open_slot, slot_minutes)
        slots_in_range = schedule.closed_slots(affected_slots, open_slot).where(
            F.col("slot") >= moment(first_slot)
        )
        return slots_in_range.union(prepended_slots).union(appended_slots).distinct()

    def _revise(self, slots: DataFrame, days: list[str]) -> None:
        applied_actions = self.plant.mills.registered(
            self._slot_runs.log.read(days)
        ).where(F.isnotnull("updated_at"))
        anchors = materialize(
            schedule.first_action(
                applied_actions.join(slots, "run_at"), "slot", "n_molino", "run_at"
            )
        )
        gains = score(self.plant.using(readings=self._readings), anchors)
        self._report.revise(wide_report(gains, slots, self.plant.mills))
        self._watch(anchors)

    def _watch(self, anchors: DataFrame) -> None:
        """Index anchors by the days their windows cover. A stale entry only causes a redundant recompute."""
        window_day = F.explode(
            F.sequence(day_of("opens_at"), day_of("closes_at"))
        ).alias("watched_on")
        index_entries = explode_windows(
            anchors, **gain_spans(self.plant.settings)
        ).select(*ANCHORS.names, window_day)
        distinct_entries, days = materialize_with_partitions(
            self._watched, index_entries.distinct()
        )
        if days:
            self._watched.append(
                distinct_entries.frame.subtract(self._watched.read(days))
            )


def stream_slot_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each slot's run counts and selected run by streaming the run and action logs."""
    return replay(SlotRunsJob, Plant.from_folder(spark, data_dir))


def stream_gain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gain report, updated incrementally as readings, runs and actions arrive."""
    return replay(GainReportJob, Plant.from_folder(spark, data_dir))
