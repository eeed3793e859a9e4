"""Audits of the computed and stored reports."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millgain.functions.clock import block_start, floor_datetime, moment
from millgain.functions.rules import is_eligible
from millgain.functions.sql import identifier
from millgain.functions.text import explode_matching_conditions
from millgain.operators.report import build_report, unpivot_report
from millgain.operators.schedule import ANCHOR_COLUMNS, Calendar, run_span, slot_spine
from millgain.operators.scoring import (
    BASELINE,
    GAIN_KEY,
    RESPONSE,
    gain_spans,
    gains_agree,
    in_phase,
)
from millgain.operators.totals import plant_instant_totals
from millgain.operators.windows import Windows
from millgain.sources.plant import (
    Plant,
    scan_stored_report,
    scan_stored_report_as_found,
)
from millgain.sources.workspace import materialize


def scoring_status(plant: Plant) -> DataFrame:
    """Return a status per slot and mill: ``scored``, or the first stage that filtered the mill out."""
    calendar = Calendar.of(plant)
    action_summary = materialize(
        calendar.of_chosen_runs(plant.mills.registered(plant.actions))
        .groupBy(*GAIN_KEY, "run_at")
        .agg(
            F.max(is_eligible()).alias("has_eligible"),
            F.min(F.when(is_eligible(), F.col("updated_at"))).alias("action_at"),
        )
    )
    windows = Windows(
        action_summary.select(*ANCHOR_COLUMNS).dropna(), **gain_spans(plant.settings)
    )
    phase_coverage = (
        windows.join(plant_instant_totals(plant, windows))
        .groupBy(GAIN_KEY)
        .agg(
            F.max(in_phase(BASELINE)).alias(BASELINE),
            F.max(in_phase(RESPONSE)).alias(RESPONSE),
        )
    )
    status = (
        F.when(F.isnull("n_runs"), "no_run")
        .when(F.isnull("run_at"), "not_implemented")
        .when(F.isnull("has_eligible"), "no_action")
        .when(~F.col("has_eligible"), "within_limits")
        .when(F.isnull("action_at"), "not_applied")
        .when(~F.col(BASELINE).eqNullSafe(True), "no_baseline")
        .when(~F.col(RESPONSE), "no_response")
        .otherwise("scored")
    )
    return (
        plant.mills.for_each_mill(calendar.slots)
        .join(action_summary.drop("run_at"), GAIN_KEY, "left")
        .join(phase_coverage, GAIN_KEY, "left")
        .select(*GAIN_KEY, status.alias("status"))
    )


def audit_stored_slots(stored: DataFrame, plant: Plant) -> DataFrame:
    """Return one row per slot and ``finding``, with the slot's stored row count.

    A slot is ``premature`` if it has not closed yet, and ``missing`` if it is closed, is later than
    the earliest stored slot and has no row.
    """
    slot_minutes = plant.settings.slot_minutes
    slot = F.col("slot")
    n_rows = F.col("n_rows")
    _, latest_run = run_span(plant)
    earliest_slot = stored.agg(F.min(slot)).first()[0]
    open_slot = latest_run and floor_datetime(latest_run, slot_minutes)
    first_expected = earliest_slot and floor_datetime(
        earliest_slot, slot_minutes
    ) + timedelta(minutes=slot_minutes)

    slot_counts = (
        stored.groupBy([identifier(name) for name in stored.columns])
        .count()
        .groupBy(slot)
        .agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_versions"))
    )
    findings = explode_matching_conditions(
        no_slot=slot.isNull(),
        off_grid=slot != block_start("slot", "date(slot)", slot_minutes),
        repeated=slot.isNotNull() & (n_rows > 1) & (F.col("n_versions") == 1),
        conflicting=slot.isNotNull() & (F.col("n_versions") > 1),
        premature=slot >= moment(open_slot),
        missing=n_rows.isNull(),
    )
    expected_slots = slot_spine(plant.spark, first_expected, open_slot, slot_minutes)
    return slot_counts.join(expected_slots, "slot", "full").select(
        slot, findings.alias("finding"), F.coalesce(n_rows, F.lit(0)).alias("n_rows")
    )


def disagreements(stored: DataFrame, plant: Plant) -> DataFrame:
    """Recompute the report and flag unstored slots as ``missing`` and mismatched values as ``differs``."""
    recomputed = materialize(build_report(plant))
    measures = plant.mills.measures
    join_keys = ["slot", "measure_name"]
    stored_gains = unpivot_report(
        stored.join(recomputed, "slot", "left_semi"), measures
    ).select(*join_keys, F.nanvl("gain", F.lit(None)).alias("stored_gain"))
    recomputed_gains = unpivot_report(recomputed, measures).select(
        *join_keys, F.col("gain").alias("fresh_gain")
    )
    mismatches = (
        stored_gains.distinct()
        .join(recomputed_gains, join_keys)
        .where(~gains_agree("stored_gain", "fresh_gain"))
        .select(
            *join_keys, F.lit("differs").alias("status"), "stored_gain", "fresh_gain"
        )
    )
    missing_slots = recomputed.join(stored, "slot", "left_anti").select(
        "slot", F.lit("missing").alias("status")
    )
    return mismatches.unionByName(missing_slots, allowMissingColumns=True)


def unscored_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reason for every null and zero in the report."""
    return scoring_status(Plant.from_folder(spark, data_dir))


def stored_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate, missing and invalid slots left in the stored report by earlier refreshes."""
    stored = scan_stored_report_as_found(spark, data_dir)
    return audit_stored_slots(stored, Plant.from_folder(spark, data_dir))


def reconcile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between the stored report and a recomputed one."""
    plant = Plant.from_folder(spark, data_dir)
    return disagreements(scan_stored_report(spark, data_dir, plant.mills), plant)
