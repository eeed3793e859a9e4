"""Tests for exact quantiles and Huber location estimates, with and without range narrowing before the sort."""

from __future__ import annotations

import numpy as np
import pytest

from millgain.operators import selection
from millgain.operators.selection import WeightedGroups
from tests.plants import INF, frame

RNG = np.random.default_rng(7)
VALUES = {
    "spread": RNG.standard_cauchy(300),
    "narrow": 200 + RNG.normal(size=301) * 1e-7,
    "tied": RNG.integers(-3, 4, 200).astype(float),
    "mostly one value": np.array([5.0] * 30 + [1.0, 9.0]),
    "with infinities": np.array(
        [-INF, 1.0, 2.0, 2.5, 3.0, 4.0, 7.0, 8.0, 9.0, 11.0, 12.0, INF]
    ),
    "single": np.array([4.0]),
}
WEIGHTS = {name: RNG.integers(1, 4, len(values)) for name, values in VALUES.items()}
SAMPLES = {name: np.repeat(values, WEIGHTS[name]) for name, values in VALUES.items()}


def huber_by_bisection(sample: np.ndarray) -> float:
    median = np.median(sample)
    delta = 2 * np.median(np.abs(sample - median))
    low, high = median - 2 * delta, median + 2 * delta
    for _ in range(100):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if (sample - mid).clip(-delta, delta).sum() > 0 else (low, mid)
        )
    return low


@pytest.fixture(params=[10_000, 250], ids=["sorted", "narrowed"])
def groups(request, spark, monkeypatch) -> WeightedGroups:
    monkeypatch.setattr(selection, "MAX_SORTED_ROWS", request.param)
    rows = [
        (name, float(value), int(weight))
        for name, values in VALUES.items()
        for value, weight in zip(values, WEIGHTS[name])
    ]
    return WeightedGroups.of(
        frame(spark, rows, "name string, value double, weight long"), ["name"]
    )


def test_quantiles_match_numpy(groups):
    actual = {
        name: list(values)
        for name, *values in groups.quantiles(a=0.25, b=0.5, c=0.7).collect()
    }
    assert actual == {
        name: pytest.approx(np.quantile(sample, [0.25, 0.5, 0.7]), rel=1e-14, abs=1e-13)
        for name, sample in SAMPLES.items()
    }


def test_huber_levels_match_bisection(groups):
    expected = {name: huber_by_bisection(sample) for name, sample in SAMPLES.items()}
    assert dict(groups.huber_levels(2.0).collect()) == pytest.approx(
        expected, rel=1e-13, abs=1e-12
    )
