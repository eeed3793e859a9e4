"""Cross-correlation and change point detection for mill throughput.

Spark aggregates the readings to one mean per mill and clock period. NumPy then processes those
means, whose count depends on the time range rather than the sampling rate.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millgain.functions.clock import seconds_between
from millgain.operators.totals import throughput_means
from millgain.sources.plant import Plant

LAGS_MINUTES = (0, 15, 30, 45, 60)
PAIR_KEY = ("mill_a", "mill_b", "lag_minutes")
MIN_PAIRS = 3

# Number of periods that one task correlates at a time.
TILE_PERIODS = 1_024

# Means of a constant signal can differ by rounding error. Treat a relative range below this as constant.
CONSTANT_RANGE = 1e-13

MIN_SEGMENT_POINTS = 4
MIN_REDUCTION = 0.000001


def _tile_moments(
    means: DataFrame, period_minutes: int, lags_minutes: Sequence[int]
) -> DataFrame:
    """Compute the count, means, ranges and centred sums per ``PAIR_KEY`` and time tile.

    Each tile is a periods-by-mills matrix, which avoids materializing the pairs of means as rows.
    """
    lag_offsets = {lag: lag // period_minutes for lag in lags_minutes}
    max_offset = max(lag_offsets.values())

    def compute_moments(tile: pd.DataFrame) -> pd.DataFrame:
        mills, columns = np.unique(tile["n_molino"], return_inverse=True)
        values = np.zeros((TILE_PERIODS + max_offset, len(mills)))
        has_value = np.zeros(values.shape, dtype=bool)
        values[tile["row"], columns], has_value[tile["row"], columns] = (
            tile["tph"],
            True,
        )
        results = []
        for lag, offset in lag_offsets.items():
            shifted_rows = slice(offset, offset + TILE_PERIODS)
            for column, mill in enumerate(mills):
                pair_mask = has_value[:TILE_PERIODS, [column]] & has_value[shifted_rows]
                stats = {
                    "mill_a": mill,
                    "mill_b": mills,
                    "lag_minutes": lag,
                    "n": pair_mask.sum(0),
                }
                centred = {}
                for side, series in (
                    ("a", values[:TILE_PERIODS, [column]]),
                    ("b", values[shifted_rows]),
                ):
                    mean = np.where(pair_mask, series, 0).sum(0) / np.maximum(
                        stats["n"], 1
                    )
                    centred[side] = np.where(pair_mask, series - mean, 0)
                    stats[f"mean_{side}"] = mean
                    stats[f"min_{side}"] = np.where(pair_mask, series, np.inf).min(0)
                    stats[f"max_{side}"] = np.where(pair_mask, series, -np.inf).max(0)
                for left, right in ("aa", "ab", "bb"):
                    stats[f"sum_{left}{right}"] = (centred[left] * centred[right]).sum(
                        0
                    )
                results.append(pd.DataFrame(stats))
        return pd.concat(results)

    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01'")
    period_idx = F.floor(seconds_between(epoch, "period") / (60 * period_minutes))
    # Replicate a tile's first periods into the previous tile to complete pairs that cross the boundary.
    tile_ids = F.sequence(
        F.floor((period_idx - max_offset) / TILE_PERIODS),
        F.floor(period_idx / TILE_PERIODS),
    )
    double_columns = (
        "mean_a min_a max_a mean_b min_b max_b sum_aa sum_ab sum_bb".split()
    )
    schema = "mill_a long, mill_b long, lag_minutes int, n long, " + ", ".join(
        f"{name} double" for name in double_columns
    )
    return (
        means.withColumn("tile", F.explode(tile_ids))
        .select(
            "tile",
            (period_idx - F.col("tile") * TILE_PERIODS).alias("row"),
            "n_molino",
            "tph",
        )
        .groupBy("tile")
        .applyInPandas(compute_moments, schema)
        .where((F.col("n") > 0) & (F.col("mill_a") != F.col("mill_b")))
        # Restore NaNs caused by infinite readings: Arrow converts them to nulls, which sums would skip.
        .fillna(float("nan"), double_columns)
    )


def lagged_correlations(
    plant: Plant, period_minutes: int = 15, lags_minutes: Sequence[int] = LAGS_MINUTES
) -> DataFrame:
    """Compute the Pearson correlation of ``mill_a``'s mean throughput with ``mill_b``'s, ``lag_minutes`` later."""
    if any(lag < 0 or lag % period_minutes for lag in lags_minutes):
        raise ValueError(
            f"lags must be non-negative multiples of {period_minutes} minutes"
        )
    n = F.col("n")
    pair_window = Window.partitionBy(*PAIR_KEY)

    def deviation_from_pooled_mean(side: str) -> Column:
        mean = F.col(f"mean_{side}")
        return mean - F.sum(n * mean).over(pair_window) / F.sum(n).over(pair_window)

    def merge_moments(left: str, right: str) -> Column:
        between_tiles = n * F.col(f"shift_{left}") * F.col(f"shift_{right}")
        return F.sum(F.col(f"sum_{left}{right}") + between_tiles)

    def has_variation(side: str) -> Column:
        low = F.min(f"min_{side}")
        high = F.max(f"max_{side}")
        return high - low > CONSTANT_RANGE * F.abs(low)

    correlation = F.try_divide(
        merge_moments("a", "b"),
        F.sqrt(merge_moments("a", "a") * merge_moments("b", "b")),
    )
    return (
        _tile_moments(
            throughput_means(plant, period_minutes), period_minutes, lags_minutes
        )
        .withColumns(
            {
                "shift_a": deviation_from_pooled_mean("a"),
                "shift_b": deviation_from_pooled_mean("b"),
            }
        )
        .groupBy(*PAIR_KEY)
        .agg(
            F.sum(n).alias("n_pairs"),
            F.when(has_variation("a") & has_variation("b"), correlation).alias(
                "correlation"
            ),
        )
        .where(F.col("n_pairs") >= MIN_PAIRS)
    )


def steady_segments(plant: Plant) -> DataFrame:
    """Split each mill's hourly means into steady segments using binary segmentation.

    A segment is split at the point that most reduces the squared deviations from the segment means,
    provided the reduction exceeds a penalty of twice the series' variance times the log of its length.
    """

    def segment_series(hourly_means: pd.DataFrame) -> pd.DataFrame:
        hourly_means = hourly_means.sort_values("period")
        tph = hourly_means["tph"].to_numpy()
        times = hourly_means["period"].to_numpy()
        penalty = max(2 * tph.var() * np.log(len(tph)), MIN_REDUCTION)
        pending, segments = [(0, len(tph))], []
        while pending:
            start, end = pending.pop()
            size, mean = end - start, tph[start:end].mean()
            left_sizes = np.arange(MIN_SEGMENT_POINTS, size - MIN_SEGMENT_POINTS + 1)
            cusum = np.cumsum(tph[start:end] - mean)[left_sizes - 1]
            reduction = cusum**2 * size / (left_sizes * (size - left_sizes))
            max_reduction = reduction.max(initial=0.0)
            if max_reduction > penalty:
                # Treat reductions that differ only by rounding error as ties and pick the earliest split.
                split_idx = (
                    start
                    + left_sizes[np.argmax(reduction >= max_reduction * (1 - 1e-12))]
                )
                pending += [(start, split_idx), (split_idx, end)]
            else:
                segments.append(
                    (
                        hourly_means["n_molino"].iloc[0],
                        times[start],
                        times[end - 1],
                        size,
                        mean,
                    )
                )
        return pd.DataFrame(segments)

    schema = (
        "n_molino long, first_hour timestamp_ntz, last_hour timestamp_ntz, "
        "n_hours long, mean_tph double"
    )
    return (
        throughput_means(plant, 60)
        .groupBy("n_molino")
        .applyInPandas(segment_series, schema)
    )


def mill_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise throughput correlations between mills at lags from zero to one hour."""
    return lagged_correlations(Plant.from_folder(spark, data_dir))


def throughput_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segments of steady throughput, whose level shifts could be mistaken for gains."""
    return steady_segments(Plant.from_folder(spark, data_dir))
