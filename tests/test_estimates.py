"""Test statistical queries that have no SQL definition against brute-force implementations."""

from __future__ import annotations

import itertools
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from millgain.plans.effects.controls import match_nearest_controls
from millgain.plans.effects.inference import (
    action_effect_panel,
    bootstrap_means,
    two_way_fixed_effects,
)
from millgain.plans.signals import patterns
from millgain.plans.signals.sketches import (
    QUANTILES,
    approx_signal_quantiles,
    approx_tag_instants,
)
from millgain.plans.signals.throughput import smoothed_throughput
from tests.compare import assert_same_rows, to_multiset, run_reference_query, run_sql
from tests.plants import INF, at, frame, scan


def test_smoothing_handles_multi_year_gap(plant_of):
    readings = (
        scan(1, at("00:59"), 200)
        + scan(1, at("01:14"), 300)
        + scan(1, at("00:00", day=900), 170)
    )
    rows = smoothed_throughput(plant_of(readings=readings)).orderBy("ts").collect()
    assert [row.smoothed for row in rows] == pytest.approx([200, 250, 170])


def test_smoothing_propagates_infinity_across_long_gap(plant_of):
    values = {
        at("01:00"): 200,
        at("01:10"): INF,
        at("00:00", day=20): 170,
        at("03:00", day=20): 180,
    }
    readings = [row for ts, value in values.items() for row in scan(1, ts, value)]
    rows = smoothed_throughput(plant_of(readings=readings)).orderBy("ts").collect()
    assert [row.smoothed for row in rows] == [200, INF, INF, INF]


def segment_lengths(points: np.ndarray, penalty: float) -> list[int]:
    def cost(segment: np.ndarray) -> float:
        return segment.var() * len(segment)

    gains = {
        split: cost(points) - cost(points[:split]) - cost(points[split:])
        for split in range(4, len(points) - 3)
    }
    best_split = max(gains, key=gains.get, default=None)
    if best_split is None or gains[best_split] <= max(penalty, 0.000001):
        return [len(points)]
    return segment_lengths(points[:best_split], penalty) + segment_lengths(
        points[best_split:], penalty
    )


def test_change_points_match_brute_force_binary_segmentation(spark, samples):
    data_dir = str(samples / "sf0.01")
    valid_readings = run_reference_query("valid_readings", data_dir).to_pandas()
    expected = []
    for mill, mill_readings in valid_readings.groupby("n_molino"):
        hourly_means = mill_readings.groupby(mill_readings["ts"].dt.floor("h"))[
            "value"
        ].mean()
        lengths = segment_lengths(
            hourly_means.to_numpy(),
            2 * hourly_means.var(ddof=0) * np.log(len(hourly_means)),
        )
        for start, end in itertools.pairwise([0, *np.cumsum(lengths)]):
            segment = hourly_means.iloc[start:end]
            expected.append(
                (
                    mill,
                    segment.index[0],
                    segment.index[-1],
                    len(segment),
                    pytest.approx(segment.mean()),
                )
            )
    assert len(expected) > 20
    assert (
        sorted(map(tuple, patterns.throughput_change_points(spark, data_dir).collect()))
        == expected
    )


def test_short_constant_and_symmetric_series(plant_of):
    values_by_mill = {
        1: [200, 900] * 3,
        2: [200.1] * 20,
        3: [200] * 6 + [250] + [300] * 6,
    }
    plant = plant_of(
        readings=[
            row
            for mill, values in values_by_mill.items()
            for hour, value in enumerate(values)
            for row in scan(mill, at(f"{hour:02}:30"), value, n_low=1 + hour % 3)
        ]
    )
    segments = sorted(patterns.steady_segments(plant).collect())
    assert [(row.n_molino, row.n_hours) for row in segments] == [
        (1, 6),
        (2, 20),
        (3, 6),
        (3, 7),
    ]
    for row in patterns.lagged_correlations(plant).collect():
        assert (row.correlation is None) == (
            2 in row[:2] or (3 in row[:2] and row[:3] != (1, 3, 60))
        )


def test_correlation_is_independent_of_tile_size(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(patterns, "TILE_PERIODS", 16)
    actual_df = patterns.mill_correlation(spark, awkward_dir)
    assert_same_rows(actual_df, run_reference_query("mill_correlation", awkward_dir))


def test_approx_quantiles_are_within_rank_error_bound(spark, samples):
    data_dir = str(samples / "sf0.01")
    sql = """SELECT tag, date_trunc('month', ts)::DATE, list(value) FROM input_tags
             WHERE tag IS NOT NULL AND ts IS NOT NULL AND isfinite(value) GROUP BY ALL"""
    columns = run_sql(sql, data_dir).to_pydict().values()
    groups = {(tag, month): np.array(values) for tag, month, values in zip(*columns)}
    actual = approx_signal_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.n_readings for row in actual} == {
        key: len(v) for key, v in groups.items()
    }
    for row, (name, quantile) in itertools.product(actual, QUANTILES.items()):
        values = groups[row[:2]]
        assert row[name] in values
        assert (values < row[name]).sum() <= (quantile + 0.002) * len(values) + 1
        assert (values <= row[name]).sum() >= (quantile - 0.002) * len(values) - 1


def test_approx_distinct_counts_are_within_tolerance(spark, samples):
    data_dir = str(samples / "sf0.01")
    sql = """SELECT tag, month, count(*), count(DISTINCT ts)
             FROM (SELECT *, date_trunc('month', ts)::DATE AS month
                   FROM (FROM input_tags UNION ALL BY NAME FROM late_tags))
             WHERE tag IS NOT NULL AND ts IS NOT NULL GROUP BY tag, ROLLUP (month)"""
    expected = {
        (tag, month): (n_rows, pytest.approx(n_timestamps, rel=0.04, abs=2))
        for tag, month, n_rows, n_timestamps in zip(
            *run_sql(sql, data_dir).to_pydict().values()
        )
    }
    assert {
        row[:2]: row[2:] for row in approx_tag_instants(spark, data_dir).collect()
    } == expected


def test_bootstrap_intervals_match_exact_distribution_in_any_row_order(spark):
    skewed_gains = [-3.0, 0.1, 0.7, 2.3, 5.9, 41.0]
    rows = [(1, gain) for gain in skewed_gains] + [(2, 1.0)] * 4 + [(-3, 0.1)] * 7
    forward_result, reversed_result = (
        to_multiset(
            bootstrap_means(frame(spark, ordered_rows, "n_molino long, gain double"))
        )
        for ordered_rows in (rows, rows[::-1])
    )
    assert forward_result == reversed_result
    constant_row, skewed_row, small_sample_row = sorted(forward_result)
    means = np.mean(
        list(itertools.product(skewed_gains, repeat=len(skewed_gains))), axis=1
    )
    assert skewed_row[:3] == (1, 6, pytest.approx(np.mean(skewed_gains)))
    assert np.quantile(means, 0.015) <= skewed_row[3] <= np.quantile(means, 0.035)
    assert np.quantile(means, 0.965) <= skewed_row[4] <= np.quantile(means, 0.985)
    assert small_sample_row == (2, 4, 1.0, None, None)
    assert constant_row[3:] == (0.1, 0.1)


def test_panel_regression_matches_ols_with_dummy_variables(spark, awkward_dir):
    valid_readings, calendar, first_actions = (
        run_reference_query(name, awkward_dir).to_pandas()
        for name in ("valid_readings", "slot_calendar", "first_actions")
    )
    treated_keys = set(zip(first_actions["slot"], first_actions["n_molino"]))
    observations = []
    for slot, run_at in calendar[["slot", "run_at"]].dropna().itertuples(index=False):
        offset_hours = (valid_readings["ts"] - run_at) / timedelta(hours=1)
        before, after = (
            valid_readings[window].groupby("n_molino")["value"].mean()
            for window in (
                offset_hours.between(-1, 0),
                offset_hours.between(0, 2, "right"),
            )
        )
        outcomes = (after / before - 1).dropna()
        observations += [
            (slot, mill, (slot, mill) in treated_keys, y)
            for mill, y in outcomes.items()
        ]
    panel = pd.DataFrame(observations, columns=["slot", "mill", "acted", "outcome"])
    actual = action_effect_panel(spark, awkward_dir).collect()
    assert len(actual) == 2
    for month_start, *metrics in actual:
        month_panel = panel[panel["slot"].dt.month == month_start.month]
        design_matrix = pd.get_dummies(
            month_panel[["acted", "slot", "mill"]], columns=["slot", "mill"]
        ).to_numpy(float)
        coefficients = np.linalg.lstsq(
            design_matrix, month_panel["outcome"], rcond=1e-10
        )[0]
        rmse = np.sqrt(
            np.mean((design_matrix @ coefficients - month_panel["outcome"]) ** 2)
        )
        assert metrics == pytest.approx(
            [len(month_panel), month_panel["acted"].sum(), coefficients[0], rmse]
        )


def test_panel_effect_is_null_when_treatment_is_constant_per_mill(spark):
    rows = [
        (at(f"0{hour}:00"), mill, mill == 1, mill + hour / 7)
        for hour in (0, 4, 8)
        for mill in (1, 2, 3)
    ]
    panel_df = frame(
        spark, rows, "slot timestamp_ntz, n_molino long, acted boolean, outcome double"
    )
    assert two_way_fixed_effects(panel_df).first()[1:] == (9, 3, None, 0.0)


def test_control_matching_breaks_near_ties_by_earliest_slot(spark):
    def create_baselines_df(*rows):
        schema = "slot timestamp_ntz, n_molino long, baseline double, rise_tph double"
        return frame(
            spark,
            [(at("00:00", day), mill, baseline, 0.0) for day, mill, baseline in rows],
            schema,
        )

    treated_df = create_baselines_df((0, 1, 200.0), (0, 2, 200.0), (0, 3, 200.0))
    controls_df = create_baselines_df(
        (4, 1, 199.0),
        (3, 1, 201.0),
        (2, 1, 201.0000004),
        (1, 1, 201.000002),
        (5, 2, 200.0),
        (1, 2, 150.0),
    )
    matches_df = match_nearest_controls(treated_df, controls_df).select(
        "n_molino", "control.baseline"
    )
    assert dict(matches_df.collect()) == {1: 201.0000004, 2: 200.0, 3: None}
