"""Tests that ingestion keeps readings, actions and the report consistent across out-of-order or failed deliveries."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from millgain import SchemaError
from millgain.jobs.ingestion import Delivery, Ingestion
from millgain.sources.plant import INPUTS
from millgain.sources.store import Store
from tests.compare import to_multiset
from tests.plants import (
    EXAMPLE_REPORT,
    action_row,
    at,
    frame,
    report_row,
    worked_example,
)

READINGS = worked_example()["readings"]
ACTIONS = [(number, *row[1:]) for number, row in enumerate(worked_example()["actions"])]
CORRECTIONS = [
    (at("02:40"), "T13.FEED", 900.0, at("09:00")),
    (at("02:40"), "T13.FEED", None, at("10:00")),
]
CORRECTED_REPORT = [
    report_row(at("00:00"), caso1m1=20.0, caso2m9=-26.0, caso2mun=50.0),
    *EXAMPLE_REPORT[1:],
]


@pytest.fixture
def ingest(spark, example, store):
    """Return a function that ingests rows by input role with a new job instance and reads the stored report."""

    def run_ingestion(name: str, plant=example, **feeds: list[tuple]) -> Counter:
        job = Ingestion(plant, Store(spark, store.path))
        job.ingest(
            Delivery(
                name,
                **{
                    role: frame(spark, rows, INPUTS[role][1])
                    for role, rows in feeds.items()
                },
            )
        )
        return to_multiset(job.report.read())

    return run_ingestion


def count_rows_by_table(store: Store) -> dict[str, int]:
    store.reload()
    return {table.name: table.read().count() for table in store.tables()}


def test_correction_overrides_later_arriving_readings_and_replay_is_idempotent(
    ingest, store
):
    first_batch = {
        "late_readings": CORRECTIONS,
        "actions": [*ACTIONS, action_row(at("08:00"), at("08:10"), 1)],
    }
    second_batch = {
        "readings": READINGS,
        "late_readings": [(at("02:40"), "T13.FEED", 990.0, at("08:00"))],
    }
    assert ingest("monday", **first_batch) == to_multiset(
        [report_row(at("00:00")), *EXAMPLE_REPORT[1:]]
    )
    assert ingest("tuesday", **second_batch) == to_multiset(CORRECTED_REPORT)
    counts_before = count_rows_by_table(store)
    version = store.version
    assert counts_before["reading_history"] == len(READINGS) - 1
    assert [
        counts_before[f"rejected_{feed}"]
        for feed in ("readings", "corrections", "actions")
    ] == [1, 1, 1]
    assert (
        ingest("monday", **first_batch)
        == ingest("tuesday", **second_batch)
        == to_multiset(CORRECTED_REPORT)
    )
    assert count_rows_by_table(store) == counts_before and store.version == version


def test_revised_actions_and_new_runs_update_only_affected_slots(
    spark, ingest, example, store
):
    ingest("monday", readings=READINGS, actions=ACTIONS)
    runs_df = example.runs.union(
        frame(spark, [(at("00:00", day=31),)], INPUTS["runs"][1])
    )
    extended_plant = example.using(runs=runs_df)
    extended = ingest("tuesday", extended_plant)
    assert extended.total() == 6 * 31 and to_multiset(EXAMPLE_REPORT) <= extended
    february_paths = Store(spark, store.path).paths("report", ["2024-02-01"])

    moved_action = (10, at("08:00"), at("12:30"), 1, True, None, None)
    withdrawn_action = (4, at("02:00"), at("03:01"), 9, True, None, None)
    revised = ingest(
        "wednesday", extended_plant, actions=[moved_action, withdrawn_action]
    )
    expected = [
        report_row(at("00:00"), caso1m1=20.0, caso2mun=30.0),
        report_row(at("08:00")),
    ]
    assert (
        revised - extended == to_multiset([*expected, report_row(at("12:00"), None)])
        and revised.total() == 6 * 31
    )
    assert Store(spark, store.path).paths("report", ["2024-02-01"]) == february_paths


def test_schema_mismatch_rejects_entire_delivery(example, store):
    for actions_df in (
        example.actions.drop("updated_at"),
        example.actions.withColumn("id", F.lit("7")),
    ):
        with pytest.raises(SchemaError, match="actions of monday"):
            Ingestion(example, store).ingest(
                Delivery("monday", example.readings, actions=actions_df)
            )
    assert store.root.names() == []
