"""K-means for low-dimensional standardized data, with results independent of row order.

MLlib's k-means samples its initial centres from the partitions and runs only once. Here, Spark first
aggregates the points into grid cells, multiple initializations are tried on those cells without
further Spark jobs, and the best result is refined on the full dataset.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cells per unit of log(1 + |z|). After standardization, n points lie within sqrt(n) of the origin, so
# each axis has at most a few hundred cells. Finer grids are used when too few cells are occupied.
GRID_SCALES = tuple(16.0**power for power in range(1, 13))
N_STARTS = 32

# Each initialization only produces a candidate, so it need not converge within this many iterations.
STEPS_PER_START = 100

# Refinement stops once no centre moves further than this, in standard deviations.
CONVERGENCE_TOLERANCE = 0.002


def nearest_centre(coordinates: Sequence[Column], centres: np.ndarray) -> Column:
    """Return the index of the centre closest to each point."""
    candidates = [
        F.struct(
            sum(
                (z - float(centre_z)) * (z - float(centre_z))
                for z, centre_z in zip(coordinates, centre)
            ).alias("d"),
            F.lit(index).alias("index"),
        )
        for index, centre in enumerate(centres)
    ]
    return F.array_min(F.array(*candidates))["index"]


def _group_means(
    points: DataFrame, coordinates: Sequence[Column], group_cols: Sequence[Column]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted group keys, counts and means. Means are rounded to remove summation-order noise."""
    summary = points.groupBy(*group_cols).agg(
        F.count("*"), *[F.avg(z) for z in coordinates]
    )
    table = np.array(sorted(summary.collect()), dtype=float).reshape(
        -1, len(summary.columns)
    )
    return (
        table[:, : len(group_cols)],
        table[:, len(group_cols)],
        table[:, len(group_cols) + 1 :].round(12),
    )


def _best_initial_centres(
    cells: np.ndarray, counts: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Return the lowest-cost centres from several weighted k-means runs with k-means++ initialization."""
    rng = np.random.default_rng(seed)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centres[None]) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centres = rng.choice(cells, 1, p=counts / counts.sum())
        while len(centres) < k:
            sampling_weights = counts * squared_distances(centres).min(axis=1)
            centres = np.vstack(
                [
                    centres,
                    rng.choice(cells, p=sampling_weights / sampling_weights.sum()),
                ]
            )
        for _ in range(STEPS_PER_START):
            member_weights = (
                np.eye(k)[squared_distances(centres).argmin(axis=1)].T * counts
            )
            cluster_sizes = member_weights.sum(axis=1, keepdims=True)
            new_centres = np.where(
                cluster_sizes > 0,
                member_weights @ cells / np.maximum(cluster_sizes, 1),
                centres,
            )
            if np.array_equal(new_centres, centres):
                break
            centres = new_centres
        return centres

    candidates = [run_kmeans() for _ in range(N_STARTS)]
    return min(
        candidates, key=lambda centres: counts @ squared_distances(centres).min(axis=1)
    )


def fit_kmeans(
    points: DataFrame, coordinates: Sequence[Column], k: int, seed: int
) -> np.ndarray:
    """Return ``k`` centres sorted by cluster mean, or one per distinct point if there are fewer than ``k``."""
    for scale in GRID_SCALES:
        grid = [F.rint(F.signum(z) * F.log1p(F.abs(z)) * scale) for z in coordinates]
        _, counts, cells = _group_means(points, coordinates, grid)
        if (
            len(cells) >= k
            or len(cells) == points.select(*coordinates).distinct().count()
        ):
            break
    if len(np.unique(cells, axis=0)) < k:
        return np.unique(cells, axis=0)

    new_centres = _best_initial_centres(cells, counts, k, seed)
    # This terminates because moving a centre always lowers the cost and there are finitely many assignments.
    while True:
        centres = new_centres
        new_centres = new_centres.copy()
        cluster_ids, _, means = _group_means(
            points, coordinates, [nearest_centre(coordinates, centres)]
        )
        new_centres[cluster_ids[:, 0].astype(int)] = means
        if np.abs(new_centres - centres).max() <= CONVERGENCE_TOLERANCE:
            return centres[np.lexsort(new_centres.T[::-1])]
