"""Restate stored gains after late readings arrive, with no limit on the lookback period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millgain.functions.clock import moment
from millgain.jobs.corrections import READING_KEY, get_latest_corrections
from millgain.operators.joins import MaterializedFrame, materialize_with_stats
from millgain.operators.merge import materialize_with_partitions
from millgain.operators.schedule import run_span, slot_anchors
from millgain.operators.scoring import (
    GAIN_KEY,
    RESPONSE,
    anchors_affected_by,
    gain_spans,
    gains_agree,
    score,
    score_instants,
)
from millgain.operators.totals import totals_per_instant, usable_readings
from millgain.operators.windows import Windows
from millgain.schemas import ANCHORS, DOUBLE, INT, LONG, build_schema
from millgain.sources.plant import Plant
from millgain.sources.store import Store, by_month
from millgain.sources.workspace import materialize

GAINS_SCHEMA = build_schema(
    ANCHORS, baseline=DOUBLE, baseline_hl=DOUBLE, caso=INT, n_blocks=LONG, gain=DOUBLE
)


def diff_gains(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the slots and mills whose gain was ``added``, ``removed`` or ``changed``, with old and new values."""

    def prefix_columns(gains: DataFrame, prefix: str) -> DataFrame:
        value_columns = [
            F.col(name).alias(f"{prefix}_{name}") for name in ("caso", "gain")
        ]
        return gains.select(*GAIN_KEY, *value_columns)

    is_unchanged = (F.col("old_caso") == F.col("new_caso")) & gains_agree(
        "old_gain", "new_gain"
    )
    change_type = (
        F.when(F.col("old_caso").isNull(), "added")
        .when(F.col("new_caso").isNull(), "removed")
        .when(~is_unchanged, "changed")
    )
    return (
        prefix_columns(old, "old")
        .join(prefix_columns(new, "new"), GAIN_KEY, "full")
        .select(
            *GAIN_KEY,
            change_type.alias("kind"),
            "old_caso",
            "old_gain",
            "new_caso",
            "new_gain",
        )
        .where(F.col("kind").isNotNull())
    )


def score_with_corrections(
    plant: Plant, anchors: DataFrame, corrections: MaterializedFrame
) -> DataFrame:
    """Compute ``score`` with each correction replacing all readings with the same tag and timestamp.

    Readings are filtered to the anchors' windows before the anti-join with the corrections.
    """
    windows = Windows(anchors, **gain_spans(plant.settings))
    original = usable_readings(plant, windows).join(
        corrections.for_join, READING_KEY, "left_anti"
    )
    corrected = usable_readings(plant.using(readings=corrections.frame), windows)
    return score_instants(
        totals_per_instant(original.unionByName(corrected)), windows, plant.settings
    )


class StoredGains:
    """A stored table of a plant's gains in long format.

    A second table tracks settled anchors: those scored after their response window closed, whether or
    not they produced a result. The time of the latest run is used as the scoring time.
    """

    def __init__(self, store: Store, plant: Plant) -> None:
        self.table = store.table("gains", GAINS_SCHEMA, by_month("slot"))
        self._settled = store.table("settled_anchors", ANCHORS, by_month("slot"))
        self._plant = plant
        self._anchors = materialize(slot_anchors(plant))

    def _settle(self, months: list[str] | None = None) -> None:
        closes_at = gain_spans(self._plant.settings)[RESPONSE].closes_at
        anchors = self._anchors.where(closes_at < moment(run_span(self._plant)[1]))
        if months is not None:
            anchors = anchors.where(self._settled.partitioning.is_in(months))
        self._settled.replace(anchors, months)

    def rebuild(self) -> None:
        """Compute and store every gain from the plant's readings."""
        with self.table.store.publishing():
            self.table.replace(score(self._plant, self._anchors))
            self._settle()

    def restate(self, late_readings: DataFrame) -> DataFrame:
        """Update the table from the logs and all late readings to date; return the ``diff_gains`` result.

        Only anchors that are unsettled, or have a late throughput or limit reading inside a window, are
        rescored. A gain is deleted if its anchor no longer exists, e.g. because a later run superseded it.
        """
        plant = self._plant
        corrections = materialize_with_stats(get_latest_corrections(late_readings))
        current_anchors = self._anchors
        settled_anchors = self._settled.read()
        affected_anchors = anchors_affected_by(
            corrections.frame, plant, current_anchors
        )
        to_rescore = materialize(
            affected_anchors.unionByName(
                current_anchors.subtract(settled_anchors)
            ).distinct()
        )
        removed_anchors = (
            self.table.read()
            .select(ANCHORS.names)
            .union(settled_anchors)
            .subtract(current_anchors)
        )
        stale_anchors, months = materialize_with_partitions(
            self.table, to_rescore.unionByName(removed_anchors)
        )
        old_gains = self.table.read(months)
        unaffected_gains = old_gains.join(stale_anchors.for_join, GAIN_KEY, "left_anti")
        with self.table.store.publishing():
            self.table.replace(
                unaffected_gains.unionByName(
                    score_with_corrections(plant, to_rescore, corrections)
                ),
                months,
            )
            self._settle(months)
        return diff_gains(old_gains, self.table.read(months))


def restate_late_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a plant's gains, restate them with its late readings, and return the changes."""
    plant = Plant.from_folder(spark, data_dir)
    gains = StoredGains(Store.scratch(spark, "gains"), plant)
    gains.rebuild()
    return gains.restate(plant.late_readings)
