"""Find dense clusters of near-duplicate vectors, whose matches can be counted without pairwise comparison.

A cluster's core holds the vectors within half the threshold angle of its centre. By the triangle inequality
any two of them match, so one cosine similarity per vector resolves all their pairs. Centres are estimated
from a sample. Which ones are found affects only performance: vectors outside every core are compared as usual.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from millgain.llm.binary_codes import to_unit_vectors, normalize_rows
from millgain.llm.support.arrays import RaggedArray

# Maximum number of sampled vectors tried as cluster seeds. This also bounds the number of centres.
MAX_SEEDS = 1_024
MIN_CLUSTER_SAMPLES = 4
MEAN_SHIFT_STEPS = 5

# Much larger than the rounding error of a cosine, so no pair in a core can fall below the threshold.
ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class DenseClusters:
    """Assigns a vector to the core of the first of ``centres`` with a cosine similarity of at least ``reach``."""

    centres: np.ndarray
    reach: float

    def cores(self, vectors: RaggedArray) -> pa.Array:
        """Return each vector's core ID, or null. IDs count down from -1 to avoid colliding with node IDs."""
        n_centres, dimension = self.centres.shape
        if not n_centres:
            return pa.nulls(len(vectors), pa.int64())
        in_core = to_unit_vectors(vectors, dimension) @ self.centres.T >= self.reach
        return pa.array(
            -1 - in_core.argmax(axis=1),
            mask=~in_core.any(axis=1) | (vectors.lengths != dimension),
        )


def find_dense_clusters(
    sample: RaggedArray, threshold: float, min_share: float
) -> DenseClusters:
    """Find clusters whose cores hold at least ``min_share`` of a sample, among vectors of the most common length.

    Each centre is initialized to the mean of a seed's neighbours. That may fall between two clusters, so it
    is refined with a few mean-shift steps over its own core.
    """
    dimension = np.bincount(sample.lengths).argmax()
    unit_vectors = to_unit_vectors(
        sample.take(np.flatnonzero(sample.lengths == dimension)), dimension
    )
    core_threshold = math.sqrt((1 + threshold) / 2) + ROUNDING_MARGIN
    min_members = max(MIN_CLUSTER_SAMPLES, min_share * len(sample))
    is_neighbour = unit_vectors[:MAX_SEEDS] @ unit_vectors.T >= threshold
    centres = []
    is_unassigned = np.ones(len(unit_vectors), bool)
    for seed in np.argsort(-is_neighbour.sum(axis=1), kind="stable"):
        members = is_neighbour[seed] & is_unassigned
        for _ in range(MEAN_SHIFT_STEPS):
            if members.sum() >= min_members:
                (centre,) = normalize_rows(
                    unit_vectors[members].mean(axis=0, keepdims=True)
                )
                members = (unit_vectors @ centre >= core_threshold) & is_unassigned
        if members.sum() >= min_members:
            centres.append(centre)
            is_unassigned &= ~members
    return DenseClusters(np.reshape(centres, (-1, dimension)), core_threshold)
