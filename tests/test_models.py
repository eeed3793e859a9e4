"""Tests for the ML models: holdout accuracy, data leakage, and edge-case or insufficient input."""

from __future__ import annotations

import itertools
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from millgain import Plant, Settings
from millgain.functions.clock import moment
from millgain.models import linear, split
from millgain.models.counterfactual import (
    EFFECT_STEPS,
    counterfactual_gain,
    exposures_to_other_runs,
)
from millgain.models.forecast import forecast_hours, throughput_forecast
from millgain.models.gain import gain_model
from millgain.models.linear import (
    ConvergenceError,
    LogisticModel,
    RidgeModel,
    categorical_feature,
)
from millgain.models.propensity import action_propensity
from millgain.models.regimes import FEATURES, Regimes, operating_regimes
from millgain.models.soft_sensor import throughput_soft_sensor
from tests.compare import assert_same_rows
from tests.plants import INF, action_row, at, frame, scan


def held_out(
    result_df, time_column: str, unit: str = "us"
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Assert a chronological 75/25 split and return the training and test rows."""
    pdf = result_df.toArrow().to_pandas()
    times = pdf[time_column].dt.floor(unit)
    assert (
        pdf["is_test"] == (times >= np.unique(times)[times.nunique() * 3 // 4])
    ).all()
    return pdf[~pdf["is_test"]], pdf[pdf["is_test"]]


@pytest.fixture
def large_dir(samples) -> str:
    return str(samples / "sf0.1")


def test_predicted_gains_are_rank_correlated_with_actuals(spark, large_dir):
    training, test = held_out(gain_model(spark, large_dir), "slot")
    assert test["gain"].rank().corr(test["predicted_gain"].rank()) > 0.3
    mae = (test["gain"] - test["predicted_gain"]).abs().mean()
    assert mae < (test["gain"] - training["gain"].mean()).abs().mean()


def test_propensity_model_beats_baseline_auc_and_brier_score(spark, large_dir):
    training, test = held_out(action_propensity(spark, large_dir), "run_at")
    acted = test["acted"]
    probability = test["probability"]
    auc = (probability.rank()[acted].mean() - (acted.sum() + 1) / 2) / (~acted).sum()
    assert auc > 0.63
    assert ((probability - acted) ** 2).mean() < (
        (training["acted"].mean() - acted) ** 2
    ).mean()


def test_forecast_beats_previous_hour_baseline(spark, large_dir):
    _, test = held_out(throughput_forecast(spark, large_dir), "hour_start")
    rmse = (
        test[["forecast_tph", "previous_tph"]]
        .sub(test["actual_tph"], axis=0)
        .pow(2)
        .mean()
        ** 0.5
    )
    assert rmse["forecast_tph"] < 0.9 * rmse["previous_tph"]


def test_soft_sensor_beats_per_mill_mean_baseline(spark, samples):
    training, test = held_out(
        throughput_soft_sensor(spark, str(samples / "sf0.01")), "ts", "D"
    )
    mill_means = test["n_molino"].map(training.groupby("n_molino")["actual_tph"].mean())
    mae = (test["estimated_tph"] - test["actual_tph"]).abs().mean()
    assert mae < 0.35 * (mill_means - test["actual_tph"]).abs().mean()


def test_single_slot_yields_no_training_rows_and_null_predictions(spark, example_dir):
    assert {
        (row.is_test, row.predicted_gain)
        for row in gain_model(spark, example_dir).collect()
    } == {(True, None)}


def test_propensities_are_zero_without_readings_or_actions(spark, folder_of):
    result = action_propensity(
        spark, folder_of(runs=[(at("01:00"),), (at("09:00"),)])
    ).collect()
    assert [row.probability for row in result] == [0.0] * 26


def test_future_readings_do_not_leak_into_forecast(spark, awkward_dir, tmp_path):
    plant = Plant.from_folder(spark, awkward_dir)
    original_df = forecast_hours(plant, str(tmp_path / "original"))
    cutoff = moment(original_df.where("is_test").agg(F.min("hour_start")).first()[0])
    should_perturb = (F.col("ts") >= cutoff) & F.col("value").between(800, 900)
    perturbed_df = plant.readings.withColumn(
        "value", F.when(should_perturb, INF).otherwise(F.col("value"))
    )
    changed_df = forecast_hours(
        plant.using(readings=perturbed_df), str(tmp_path / "changed")
    )
    up_to_cutoff = F.col("hour_start") <= cutoff
    assert_same_rows(
        changed_df.where(up_to_cutoff).drop("actual_tph"),
        original_df.where(up_to_cutoff).drop("actual_tph"),
    )
    assert np.isfinite(changed_df.toArrow()["forecast_tph"]).all()


@pytest.mark.parametrize("spacing", [timedelta(seconds=7), timedelta(microseconds=3)])
def test_split_time_is_unchanged_when_history_exceeds_sort_limit(
    spark, monkeypatch, spacing
):
    times = [at("23:58") + spacing * step for step in range(50)] + [at("00:00", day=-9)]
    monkeypatch.setattr(split, "MAX_SORTED_TIMES", 1)
    df = frame(
        spark, [(ts,) for ts in [*times, *times[:20], None]], "seen timestamp_ntz"
    )
    assert split.first_test_time(df, "seen") == sorted(times)[38]


def test_recovers_simulated_effect_despite_mean_reversion_and_plant_wide_shocks(
    spark, folder_of
):
    rng, effect = np.random.default_rng(3), 6.0
    runs = [at("01:00") + timedelta(hours=4 * slot) for slot in range(161)]
    actions = []
    readings = []
    for run in runs:
        plant_shock = rng.normal(0, 5)
        for mill in range(1, 9):
            # Actions are more likely after a throughput drop, and half of any deviation reverts without an action.
            deviation = rng.normal(0, 8)
            acted = rng.random() < (0.7 if deviation < 0 else 0.1)
            response_tph = (
                220 + deviation / 2 + plant_shock + effect * acted + rng.normal()
            )
            readings += scan(mill, run, 220 + deviation) + scan(
                mill, run + timedelta(minutes=30), response_tph
            )
            actions += [action_row(run, run + timedelta(minutes=10), mill)] * acted
    data_dir = folder_of(
        runs=[(run,) for run in runs], actions=actions, readings=readings
    )
    gains = counterfactual_gain(spark, data_dir).toArrow().to_pandas()
    assert gains["reported_gain"].mean() > effect + 1.5
    assert gains["gain"].mean() == pytest.approx(effect, abs=0.5)
    assert (
        0.8
        < ((gains["gain_low"] <= effect) & (effect <= gains["gain_high"])).mean()
        < 0.97
    )
    assert (gains["gain_high"] - gains["gain_low"]).mean() < 10


def test_recovers_simulated_effect_despite_overlapping_runs(spark, folder_of):
    """Runs occur about every 40 minutes, and each action raises its mill's throughput for two hours."""
    rng = np.random.default_rng(4)
    effect = 6.0
    start = at("00:00")
    run_minutes = 60 + np.cumsum(rng.integers(20, 60, 300))
    scan_minutes = np.arange(2.5, 12_500, 5)
    plant_cycle = 4 * np.sin(scan_minutes / 70)
    actions, readings = [], []
    for mill in range(1, 9):
        tph = 220 + plant_cycle + rng.normal(0, 3, len(scan_minutes))
        for run in run_minutes[rng.random(len(run_minutes)) < 0.3].tolist():
            action_minute = run + int(rng.integers(5, 15))
            tph += effect * (
                (scan_minutes >= action_minute) & (scan_minutes < action_minute + 120)
            )
            actions.append(
                action_row(
                    start + timedelta(minutes=run),
                    start + timedelta(minutes=action_minute),
                    mill,
                )
            )
        for minute, value in zip(scan_minutes, tph, strict=True):
            readings += scan(mill, start + timedelta(minutes=minute), value, n_low=0)
    runs = [(start + timedelta(minutes=run),) for run in run_minutes.tolist()]
    gains = (
        counterfactual_gain(
            spark, folder_of(runs=runs, actions=actions, readings=readings)
        )
        .toArrow()
        .to_pandas()
    )
    assert len(gains) == len(actions)
    assert (
        gains["gain"].mean() == pytest.approx(effect, abs=0.4)
        and gains["gain"].std() < 2
    )
    assert (
        0.85
        < ((gains["gain_low"] <= effect) & (effect <= gains["gain_high"])).mean()
        < 0.95
    )


def test_exposures_match_brute_force_on_exact_timestamps(spark):
    rng = np.random.default_rng(6)
    settings = Settings(baseline_minutes=45)
    runs = [
        at("20:00") + timedelta(minutes=minute) for minute in rng.uniform(0, 900, 60)
    ]
    rows = [
        (
            run,
            mill,
            run + timedelta(minutes=rng.uniform(-5, 70)),
            mill < 3 and bool(rng.random() < 0.7),
        )
        for run in runs
        for mill in (1, 2, 3)
    ]
    anchors = frame(
        spark,
        rows,
        "run_at timestamp_ntz, n_molino long, action_at timestamp_ntz, acted boolean",
    )
    actual = {
        row[:2]: row[2:]
        for row in exposures_to_other_runs(
            anchors, anchors.where("acted"), settings
        ).collect()
    }

    def compute_overlap_fraction(start, window_end, window_minutes: int) -> float:
        return min(max((window_end - start) / timedelta(minutes=window_minutes), 0), 1)

    for run, mill, action_at, _ in rows:
        other_times = [
            ts
            for other_run, row_mill, ts, acted in rows
            if acted and row_mill == mill and other_run != run
        ]
        steps = [
            [ts + timedelta(minutes=lag) for ts in other_times] for lag in EFFECT_STEPS
        ]
        response_end = action_at + timedelta(hours=1)
        expected = [
            sum(
                compute_overlap_fraction(ts, response_end, 60)
                - compute_overlap_fraction(ts, run, 45)
                for ts in step
            )
            for step in steps
        ]
        assert actual[run, mill] == pytest.approx(expected, abs=1e-12)


def create_correlated_examples(spark):
    columns = {
        "x": F.sin("id"),
        "y": F.sin("id") + F.cos("id") / 50,
        "weight": F.lit(1.0),
    }
    label = (F.cos("id") + F.col("id") % 7 / 9 > 0.4).cast("double")
    return spark.range(400, numPartitions=1).withColumns(
        {
            **columns,
            "label": label,
            "traits": F.array(categorical_feature("kind", F.col("id") % 7)),
        }
    )


def test_iterative_solver_matches_single_pass_solver(spark, tmp_path, monkeypatch):
    estimates = []
    for n_features in (linear.ONE_PASS_FEATURES, 0):
        monkeypatch.setattr(linear, "ONE_PASS_FEATURES", n_features)
        # Use a negligible penalty because the two solvers scale it by slightly different variances.
        model = RidgeModel(str(tmp_path / str(n_features)), ["x", "y"], penalty=1e-7)
        model.fit(create_correlated_examples(spark))
        estimates.append(
            model.predict(create_correlated_examples(spark)).toArrow()["estimate"]
        )
    assert np.allclose(*estimates, atol=1e-5)


@pytest.mark.parametrize("kind", [RidgeModel, LogisticModel])
def test_unconverged_model_is_not_saved(spark, tmp_path, monkeypatch, kind):
    monkeypatch.setattr(linear, "ONE_PASS_FEATURES", 0)
    monkeypatch.setattr(linear, "MAX_STEPS", 2)
    with pytest.raises(ConvergenceError):
        kind(str(tmp_path / "model"), ["x", "y"]).fit(create_correlated_examples(spark))
    assert not (tmp_path / "model").exists()


def test_high_cardinality_feature_gets_distinct_estimate_per_category(spark, tmp_path):
    categorical_features = F.array(categorical_feature("advice", "id"))
    training_df = spark.range(1_500).withColumns(
        {"traits": categorical_features, "label": F.col("id") / 1_500}
    )
    model = RidgeModel(str(tmp_path / "model"), [])
    model.fit(training_df)
    scored = model.predict(training_df).toArrow()
    assert len(scored["estimate"].unique()) == 1_500 and np.allclose(
        scored["estimate"], scored["label"], atol=0.01
    )


def test_gain_model_uses_all_simultaneous_advice_types(spark, folder_of):
    runs = [at("01:00") + timedelta(hours=4 * slot) for slot in range(41)]
    actions = []
    readings = []
    for slot, run in enumerate(runs):
        advice_types = ["agua", "velocidad"][: 1 + slot % 2]
        actions += [
            action_row(run, run + timedelta(minutes=10), 1, advice=advice)
            for advice in advice_types
        ]
        readings += scan(1, run, 200) + scan(
            1, run + timedelta(minutes=30), 200 + 20 * (slot % 2)
        )
    rows = gain_model(
        spark,
        folder_of(runs=[(run,) for run in runs], actions=actions, readings=readings),
    ).collect()
    assert [row.predicted_gain for row in rows] == pytest.approx(
        [row.gain for row in rows], abs=2
    )


def assign_regimes(spark, model_dir, points: list[tuple[float, float]]) -> pd.DataFrame:
    hourly_df = frame(spark, points, "load_ratio double, kwh_per_tonne double")
    Regimes(spark, str(model_dir)).fit(hourly_df)
    return Regimes(spark, str(model_dir)).assign(hourly_df).toArrow().to_pandas()


def test_regime_clustering_matches_brute_force_optimum(spark, tmp_path):
    points = np.random.default_rng(5).lognormal(size=(8, 2)) * [1, 50]
    scaled = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_inertia(labels) -> float:
        clusters = [scaled[np.equal(labels, label)] for label in set(labels)]
        return sum(cluster.var(axis=0).sum() * len(cluster) for cluster in clusters)

    result = assign_regimes(spark, tmp_path / "a", list(map(tuple, points)))
    assert compute_inertia(result["regime"]) == pytest.approx(
        min(map(compute_inertia, itertools.product(range(3), repeat=8)))
    )
    assert result.groupby("regime")[FEATURES[0]].mean().is_monotonic_increasing
    reversed_result = assign_regimes(
        spark, tmp_path / "b", list(map(tuple, points[::-1]))
    )
    assert list(reversed_result["regime"]) == list(result["regime"])[::-1]


def test_hours_are_assigned_to_nearest_regime_centroid(spark, samples):
    hours = operating_regimes(spark, str(samples / "sf0.01")).toArrow().to_pandas()
    scaled = hours[list(FEATURES)].apply(
        lambda values: (values - values.mean()) / values.std(ddof=0)
    )
    centroids = scaled.groupby(hours["regime"]).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()[None]) ** 2).sum(
        axis=2
    )
    assert (distances.argmin(axis=1) + 1 == hours["regime"]).mean() > 0.995
    assert centroids[FEATURES[0]].is_monotonic_increasing


@pytest.mark.parametrize(
    ("loads", "expected"),
    [
        ([0.9, 0.9], [1, 1]),
        ([0.9, 0.7, 0.9], [2, 1, 2]),
        ([0.9, 0.7, 0.900001], [2, 1, 3]),
    ],
)
def test_small_input_gets_one_regime_per_distinct_point(
    spark, tmp_path, loads, expected
):
    assert (
        list(assign_regimes(spark, tmp_path, [(load, 8.0) for load in loads])["regime"])
        == expected
    )
