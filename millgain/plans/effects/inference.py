"""Estimate the treatment effect of actions and its uncertainty.

Spark aggregates the readings to one row per slot and mill. NumPy then processes those rows grouped
by mill or month, so group size is bounded by the number of slots and registered mills.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millgain.functions.clock import month_of
from millgain.operators.scoring import GAIN_KEY, slot_gains
from millgain.plans.effects.controls import levels_around_runs
from millgain.sources.plant import Plant

MIN_BOOTSTRAP_GAINS = 5
RESAMPLES_PER_BATCH = 250

# Root mean square values below this are treated as floating-point noise.
ZERO_TOLERANCE = 1e-9


def bootstrap_means(
    gains: DataFrame, confidence: float = 0.95, n_resamples: int = 5_000, seed: int = 0
) -> DataFrame:
    """Compute each mill's mean gain and percentile bootstrap interval, with null bounds if there are too few gains.

    Gains are sorted and each mill has its own seeded random generator, so the interval is
    deterministic regardless of row order or task retries.
    """
    ci_quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    def bootstrap_mill(mill_pdf: pd.DataFrame) -> pd.DataFrame:
        mill_id = int(mill_pdf["n_molino"].iloc[0])
        sample = np.sort(mill_pdf["gain"].to_numpy())
        bounds = [None, None]
        if len(sample) >= MIN_BOOTSTRAP_GAINS:
            rng = np.random.default_rng([seed, mill_id % 2**64])
            means = [
                rng.choice(sample, (RESAMPLES_PER_BATCH, len(sample))).mean(axis=1)
                for _ in range(0, n_resamples, RESAMPLES_PER_BATCH)
            ]
            bounds = np.quantile(means, ci_quantiles, method="inverted_cdf").clip(
                sample[0], sample[-1]
            )
        return pd.DataFrame([(mill_id, len(sample), sample.mean(), *bounds)])

    schema = (
        "n_molino long, n_scored long, mean_gain double, ci_low double, ci_high double"
    )
    return (
        gains.select("n_molino", "gain")
        .groupBy("n_molino")
        .applyInPandas(bootstrap_mill, schema)
    )


def two_way_fixed_effects(observations: DataFrame) -> DataFrame:
    """Estimate the OLS ``effect`` of ``acted`` on ``outcome`` per month, with mill and slot fixed effects.

    Partialling the fixed effects out of both variables and regressing the residuals gives exactly the full
    model's coefficient (Frisch-Waugh-Lovell). ``effect`` is null if ``acted`` has no residual variation.
    """

    def fit_month(month_pdf: pd.DataFrame) -> pd.DataFrame:
        def demean_by_slot(pdf: pd.DataFrame) -> np.ndarray:
            pdf = pdf.astype(float)
            return (pdf - pdf.groupby(month_pdf["slot"]).transform("mean")).to_numpy()

        mill_dummies = demean_by_slot(pd.get_dummies(month_pdf["n_molino"]))
        variables = demean_by_slot(month_pdf[["acted", "outcome"]])
        mill_effects = np.linalg.pinv(mill_dummies, rcond=ZERO_TOLERANCE) @ variables
        treatment_residual, residual = (variables - mill_dummies @ mill_effects).T
        effect = None
        if np.sqrt(np.mean(treatment_residual**2)) > ZERO_TOLERANCE:
            effect = (
                treatment_residual
                @ residual
                / (treatment_residual @ treatment_residual)
            )
            residual = residual - effect * treatment_residual
        rmse = np.sqrt(np.mean(residual**2))
        counts = (len(month_pdf), month_pdf["acted"].sum())
        return pd.DataFrame(
            [
                (
                    month_pdf["month_start"].iloc[0],
                    *counts,
                    effect,
                    0.0 if rmse < ZERO_TOLERANCE else rmse,
                )
            ]
        )

    schema = "month_start date, n_observations long, n_acted long, effect double, rmse double"
    return (
        observations.select(
            month_of("slot").alias("month_start"), *GAIN_KEY, "acted", "outcome"
        )
        .groupBy("month_start")
        .applyInPandas(fit_month, schema)
    )


def gain_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a nonparametric 95% confidence interval for each mill's mean gain."""
    return bootstrap_means(slot_gains(Plant.from_folder(spark, data_dir)))


def action_effect_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the relative effect of actions on throughput, controlling for mill and slot fixed effects."""
    levels = levels_around_runs(Plant.from_folder(spark, data_dir))
    return two_way_fixed_effects(
        levels.withColumn("outcome", F.try_divide("after", "before") - 1)
    )
