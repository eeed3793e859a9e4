"""Tests for the gain formula against hand-calculated values and a brute-force reference."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime, time, timedelta
from statistics import fmean

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from millgain import Settings, ThresholdBand
from millgain.operators.schedule import Calendar
from millgain.operators.scoring import slot_gains
from millgain.plans.effects.variants import score_every_run
from tests.plants import (
    INF,
    action_row,
    at,
    generate_edge_case_plant,
    scan,
    worked_example,
)

TWO_SLOT_RUNS = [(at("02:00"),), (at("05:00"),)]


def gains_by_mill(plant) -> dict[int, float]:
    return {row.n_molino: row.gain for row in slot_gains(plant).collect()}


@pytest.mark.parametrize(
    ("block_minutes", "expected"),
    [(30, {1: 10, 9: -13, 13: 15}), (50, {1: 50 / 3, 9: -65 / 3, 13: 25})],
)
def test_gains_with_custom_block_minutes(example, block_minutes, expected):
    plant = example.using(Settings(block_minutes=block_minutes))
    assert gains_by_mill(plant) == pytest.approx(expected)


def test_blocks_align_to_midnight_before_first_response_reading(plant_of):
    run_at = at("23:30")
    readings = [row for mill in (1, 2) for row in scan(mill, at("23:00"), 200)]
    readings += scan(1, at("23:55"), 230)
    for mill in (1, 2):
        readings += scan(mill, at("00:05", day=1), 206) + scan(
            mill, at("00:15", day=1), 212
        )
    plant = plant_of(
        Settings(block_minutes=50),
        runs=[(run_at,), (at("01:00", day=1),)],
        actions=[action_row(run_at, at("23:50"), mill) for mill in (1, 2)],
        readings=readings,
    )
    # Mill 1 has a block boundary at 00:10. Mill 2's first reading is after midnight, so it has one block.
    assert gains_by_mill(plant) == pytest.approx(
        {1: (18 + 12) * 50 / 60, 2: 9 * 50 / 60}
    )


def test_runs_in_single_slot_produce_no_closed_slots(plant_of):
    assert Calendar.of(plant_of(runs=[(at("04:00"),), (at("07:59"),)])).slots.isEmpty()


def test_equipment_code_selects_threshold_and_infinity_is_valid(plant_of):
    codes = {1: 13, 2: None, 3: 14, 4: -1, 5: 5, 13: 8}
    response_tph = {5: INF}
    plant = plant_of(
        catalog=[
            (f"T{mill}.FEED", None, f"T{mill}.HI", code) for mill, code in codes.items()
        ],
        runs=TWO_SLOT_RUNS,
        actions=[action_row(at("02:00"), at("02:10"), mill) for mill in codes],
        readings=[
            row
            for mill in codes
            for row in scan(mill, at("01:30"), 156)
            + scan(mill, at("02:30"), response_tph.get(mill, 156))
        ],
    )
    assert gains_by_mill(plant) == {4: 0, 5: INF, 13: 0}


def test_million_combinations_at_one_timestamp_are_weighted_without_materializing(
    plant_of,
):
    duplicates = [
        (at("01:50"), f"T1.{name}", 200.0) for name in ("FEED", "HI", "LO")
    ] * 100
    plant = plant_of(
        runs=TWO_SLOT_RUNS,
        actions=[action_row(at("02:00"), at("02:10"), 1)],
        readings=duplicates
        + scan(1, at("01:55"), 200 + 1_000_001)
        + scan(1, at("02:30"), 211),
    )
    assert gains_by_mill(plant) == {1: 10}


def brute_force_gains(tables, rules: Settings) -> dict[tuple, tuple]:
    """Compute the baseline, case and gain for each run and mill in pure Python."""
    values_by_key = defaultdict(list)
    for ts, tag, value in tables["readings"]:
        if ts and tag is not None:
            values_by_key[tag, ts].append(math.nan if value is None else value)
    valid_by_tag = defaultdict(list)
    for tag, low_tag, high_tag, code in tables["catalog"]:
        thresholds = [
            band.tph
            for band in rules.thresholds
            if code is not None and band.first_code <= code <= band.last_code
        ]
        valid_by_tag[tag] += [
            (ts, value, high_limit)
            for (reading_tag, ts), values in values_by_key.items()
            if thresholds and reading_tag == tag
            for value in values
            for high_limit in values_by_key.get((high_tag, ts), [])
            for _ in values_by_key.get((low_tag, ts), [None])
            if value > thresholds[0] and not math.isnan(high_limit)
        ]

    def compute_period_means(
        tag: str, start: datetime, span: int, width: int
    ) -> list[list[float]]:
        window_rows = [
            row
            for row in valid_by_tag[tag]
            if start <= row[0] <= start + timedelta(minutes=span)
        ]
        periods = defaultdict(list)
        for ts, *metrics in window_rows:
            origin = datetime.combine(min(window_rows)[0].date(), time.min)
            periods[(ts - origin) // timedelta(minutes=width)].append(metrics)
        return [[fmean(column) for column in zip(*rows)] for rows in periods.values()]

    tags = {number: tag for number, _, tag in tables["mills"]}
    action_times = defaultdict(list)
    for _, run, updated_at, mill, within_limits, *_ in tables["actions"]:
        if (
            run
            and (run,) in tables["runs"]
            and updated_at
            and mill in tags
            and not within_limits
        ):
            action_times[run, mill].append(updated_at)
    gains = {}
    for (run, mill), times in action_times.items():
        baseline_start = run - timedelta(minutes=rules.baseline_minutes)
        buckets = compute_period_means(
            tags[mill], baseline_start, rules.baseline_minutes, rules.bucket_minutes
        )
        blocks = compute_period_means(
            tags[mill], min(times), rules.response_minutes, rules.block_minutes
        )
        if buckets and blocks:
            baseline, limit = map(fmean, zip(*buckets))
            gain = sum(tph - baseline for tph, _ in blocks) * rules.block_minutes / 60
            gains[run, mill] = (
                baseline,
                1 if baseline >= limit * rules.case_ratio else 2,
                gain,
            )
    return gains


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(
    seed=st.integers(2, 1_000),
    rules=st.builds(
        Settings,
        slot_minutes=st.sampled_from([360, 90, 480]),
        baseline_minutes=st.integers(25, 150),
        bucket_minutes=st.sampled_from([20, 10, 45]),
        response_minutes=st.sampled_from([130, 40, 90]),
        block_minutes=st.sampled_from([70, 25, 120, 2_000]),
        case_ratio=st.just(0.8765),
        thresholds=st.just((ThresholdBand(-9, 3, 170.0), ThresholdBand(4, 14, 156.5))),
    ),
)
def test_gains_match_brute_force_for_generated_settings(plant_of, seed, rules):
    tables = generate_edge_case_plant(seed)
    plant, expected = plant_of(rules, **tables), brute_force_gains(tables, rules)

    def collect_metrics(gains_df):
        return {
            (r.run_at, r.n_molino): (r.baseline, r.caso, r.gain)
            for r in gains_df.collect()
        }

    def get_slot_index(run: datetime) -> int:
        return (run - datetime.min) // timedelta(minutes=rules.slot_minutes)

    runs = {run for (run,) in tables["runs"] if run}
    latest_by_slot = {
        get_slot_index(run): run
        for run in sorted(runs & {row[1] for row in tables["actions"]})
    }
    selected_runs = {
        run for slot, run in latest_by_slot.items() if slot < get_slot_index(max(runs))
    }
    expected = {
        key: pytest.approx(values, abs=1e-8) for key, values in expected.items()
    }
    assert len(expected) > 30
    assert collect_metrics(score_every_run(plant)) == expected
    assert collect_metrics(slot_gains(plant)) == {
        key: expected[key] for key in expected if key[0] in selected_runs
    }
