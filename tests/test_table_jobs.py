"""Tests that table load and update jobs are idempotent, order-independent and safe to interrupt."""

from __future__ import annotations

import pytest

from millgain import Plant
from millgain.jobs.actions import CurrentActions
from millgain.jobs.corrections import ReadingHistory
from millgain.jobs.downsampling import summarize_readings, get_summary_table
from millgain.jobs.landing import Landing
from millgain.jobs.migration import migrate
from millgain.jobs.restatement import StoredGains
from millgain.operators.scoring import slot_gains
from millgain.schemas import ACTIONS, LATE_READINGS, READINGS
from tests.compare import assert_same_rows, to_multiset, run_reference_query
from tests.plants import NAN, action_row, at, frame, scan, worked_example

ONE = at("01:00")
TWO = at("02:00")
THREE = at("03:00")


def test_landing_load_is_idempotent_and_atomic(spark, store, example, broken_example):
    accepted = [(ONE, "T1.FEED", 1.0)] * 2 + [(at("01:00", day=1), "T1.LO", 2.0)]
    rejected = [
        (None, None, None, "no_time"),
        (ONE, "", None, "no_tag"),
        (ONE, "other", None, "no_value"),
        (ONE, "t1.feed", 1.0, "unknown_tag"),
    ]
    readings = frame(spark, accepted + [row[:3] for row in rejected], READINGS)
    landing = Landing(store)
    with pytest.raises(Exception, match="unreadable"):
        landing.load(broken_example.readings, example.catalog, "monday")
    for _ in range(2):
        landing.load(readings, example.catalog, "monday")
    assert landing.readings.partitions == ["2024-01-02", "2024-01-03"]
    assert to_multiset(landing.readings.read()) == to_multiset(accepted)
    assert to_multiset(landing.quarantine.read()) == to_multiset(rejected)


def test_older_correction_does_not_overwrite_newer(spark, store):
    history = ReadingHistory(store)
    other_day_row = (at("01:00", day=1), "a", None)
    history.add(
        frame(
            spark,
            [(ONE, "a", 1.0), (ONE, "a", 2.0), other_day_row, other_day_row],
            READINGS,
        )
    )
    other_day_folders = store.folders("reading_history")["2024-01-03"]
    deliveries = {
        "newer": [
            (ONE, "a", 5.0, THREE),
            (ONE, "a", 4.0, THREE),
            (ONE, "b", 6.0, THREE),
        ],
        "older": [(ONE, "a", 9.0, TWO), (ONE, "b", 9.0, TWO), (ONE, "c", 9.0, None)],
    }
    for name in ("newer", "older", "older"):
        history.merge(frame(spark, deliveries[name], LATE_READINGS), name)
    unchanged_rows = [(*other_day_row, "kept")] * 2
    assert to_multiset(history.read()) == to_multiset(
        [(ONE, "a", 5.0, "replaced"), (ONE, "b", 6.0, "inserted"), *unchanged_rows]
    )
    assert to_multiset(history.quarantine.read()) == to_multiset(
        deliveries["older"][2:]
    )
    assert store.folders("reading_history")["2024-01-03"] == other_day_folders


@pytest.mark.parametrize("order", ["aba", "ba"])
def test_action_merge_is_order_independent(spark, store, order):
    expected_rows = [
        (1, ONE, THREE, 1, None, None, None),
        (2, ONE, TWO, 1, None, NAN, None),
        (-(2**63), ONE, TWO, 1, True, 1.0, "é"),
    ]
    superseded_rows = [
        (1, TWO, TWO, 2, True, 9.0, "older"),
        (2, ONE, TWO, 1, None, 1e300, None),
        (-(2**63), ONE, TWO, 1, True, 1.0, "z"),
    ]
    null_id_rows = [(None, ONE, TWO, 1, None, None, None)] * 2
    deliveries = {
        "a": superseded_rows[:2] + expected_rows[2:] + null_id_rows,
        "b": expected_rows[:2] + superseded_rows[2:],
    }
    current_actions = CurrentActions(store)
    for name in order:
        current_actions.merge(frame(spark, deliveries[name], ACTIONS), name)
    assert_same_rows(current_actions.table.read(), frame(spark, expected_rows, ACTIONS))
    assert to_multiset(current_actions.quarantine.read()) == to_multiset(null_id_rows)


def test_restated_gains_match_full_recomputation(spark, store, awkward_dir):
    plant = Plant.from_folder(spark, awkward_dir)
    gains = StoredGains(store, plant)
    gains.rebuild()
    assert not gains.restate(plant.late_readings).isEmpty()
    assert gains.restate(plant.late_readings).isEmpty()
    merged_df = spark.createDataFrame(
        run_reference_query("merge_late_readings", awkward_dir).drop("origin"), READINGS
    )
    assert_same_rows(gains.table.read(), slot_gains(plant.using(readings=merged_df)))


def test_restating_adds_new_slots_and_removes_superseded_gains(
    spark, store, example, plant_of
):
    StoredGains(store, example).rebuild()
    tables = worked_example()
    tables["runs"] += [(at("20:00"),)]
    tables["actions"] += [action_row(at("03:30"), at("03:45"), 9)]
    tables["readings"] += scan(1, at("16:00"), 200) + scan(1, at("16:30"), 207)
    updated_plant = plant_of(**tables)
    gains = StoredGains(store, updated_plant)
    assert to_multiset(
        gains.restate(updated_plant.late_readings).select(
            "slot", "n_molino", "kind", "new_gain"
        )
    ) == to_multiset(
        [
            (at("00:00"), 1, "removed", None),
            (at("00:00"), 9, "changed", 14.0),
            (at("00:00"), 13, "removed", None),
            (at("16:00"), 1, "added", 7.0),
        ]
    )
    assert_same_rows(gains.table.read(), slot_gains(updated_plant))


def test_summaries_are_partitioned_by_bucket_width(spark, store):
    rows = [(ONE, "a", 1.0), (ONE, "a", 3.0), (TWO, "a", 8.0), (TWO, "a", NAN)]
    table = get_summary_table(store)
    table.replace(summarize_readings(frame(spark, rows, READINGS)))
    assert to_multiset(table.read(["240"])) == to_multiset(
        [("a", 240, at("00:00"), 3, 4.0, 1.0, 8.0, 3.0, 8.0)]
    )


def test_migration_ignores_unknown_columns_and_quarantines_null_slots(
    spark, store, example
):
    rows = [(ONE, 1.0, 0.0, 7.0), (ONE, 2.0, -0.0, 7.0), (None, 3.0, 3.0, 3.0)]
    wide_df = frame(
        spark,
        rows,
        "slot timestamp_ntz, caso1m1 double, caso2mun double, caso1m99 double",
    )
    table, quarantine = migrate(wide_df, example.mills, store)
    assert to_multiset(table.read()) == to_multiset(
        [(ONE, 1, 1, 2, None), (ONE, 13, 2, 1, 0.0)]
    )
    assert to_multiset(quarantine.read()) == to_multiset(rows[2:])
