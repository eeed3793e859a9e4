"""Migrate the stored report from wide to long format, so adding a mill needs no schema change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millgain.functions.numbers import is_present
from millgain.operators.report import unpivot_report
from millgain.schemas import DOUBLE, INT, LONG, TIME, build_schema
from millgain.sources.plant import Plant, scan_stored_report_as_found
from millgain.sources.registry import Mills
from millgain.sources.store import Store, Table, by_month

LONG_REPORT_SCHEMA = build_schema(
    slot=TIME, n_molino=LONG, caso=INT, n_versions=LONG, gain=DOUBLE
)


def long_report(wide_report: DataFrame, mills: Mills) -> DataFrame:
    """Unpivot the wide report to one row per slot, mill and case.

    If duplicate rows for a slot have conflicting values, ``n_versions`` exceeds 1 and ``gain`` is null,
    because there is no way to tell which row is newer.
    """
    measures = [
        measure for measure in mills.measures if measure.name in wide_report.columns
    ]
    return (
        unpivot_report(wide_report.where(F.col("slot").isNotNull()), measures)
        .where(is_present("gain"))
        .select("slot", "n_molino", "caso", "gain")
        .distinct()
        .groupBy("slot", "n_molino", "caso")
        .agg(
            F.count("*").alias("n_versions"),
            F.when(F.count("*") == 1, F.max("gain")).alias("gain"),
        )
    )


def migrate(wide_report: DataFrame, mills: Mills, store: Store) -> tuple[Table, Table]:
    """Write ``long_report``, quarantine rows with a null slot, and return both tables."""
    table = store.table("long_report", LONG_REPORT_SCHEMA, by_month("slot"))
    quarantine = store.table("rejected_report_rows", wide_report.schema)
    with store.publishing():
        table.replace(long_report(wide_report, mills))
        quarantine.replace(wide_report.where(F.col("slot").isNull()))
    return table, quarantine


def migrate_report_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a plant's stored report to long format and return the result."""
    wide_report = scan_stored_report_as_found(spark, data_dir)
    mills = Plant.from_folder(spark, data_dir).mills
    table, _ = migrate(wide_report, mills, Store.scratch(spark, "long-report"))
    return table.read()
