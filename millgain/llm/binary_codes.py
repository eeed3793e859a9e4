"""Binary codes for vectors using iterative quantization (ITQ) and multi-index hashing.

ITQ projects vectors onto their principal axes, then alternates between taking signs and finding the
rotation that minimizes the quantization error. This balances the variance across bits. Rotations from
several random initializations are concatenated to form a longer code. Each hash table is keyed by one
substring of the code, so vectors within a small Hamming distance collide in at least one table.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

import numpy as np

from millgain.llm.support.arrays import RaggedArray, mix64, concat_ranges

log = logging.getLogger(__name__)

BITS_PER_ROTATION = 64
ROTATION_STEPS = 30

# Length of the code prefix included in each hash table entry to filter a bucket's candidate pairs.
SCREEN_BITS = 128

# Centring balances the bits, but a centre inside a tight cluster would give its members dissimilar codes.
MAX_CENTRE_NORM = 0.5

TARGET_BUCKET_ROWS = 256
CALIBRATION_PAIRS = 4_000
TABLE_SAFETY_FACTOR = 2.0


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, avoiding overflow and underflow. All-zero rows are unchanged."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True, initial=0)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def to_unit_vectors(vectors: RaggedArray, dimension: int) -> np.ndarray:
    """Convert to unit vectors of a fixed dimension. Shorter vectors are zero-padded; longer ones wrap and are summed."""
    if (vectors.lengths == dimension).all():
        return normalize_rows(vectors.values.reshape(-1, dimension).astype(np.float64))
    flat_indices = (
        vectors.owners * dimension + concat_ranges(0, vectors.lengths) % dimension
    )
    return normalize_rows(
        np.bincount(flat_indices, vectors.values, len(vectors) * dimension).reshape(
            -1, dimension
        )
    )


def learn_rotation(
    projected: np.ndarray, rng: np.random.Generator, steps: int = ROTATION_STEPS
) -> np.ndarray:
    """Learn the ITQ rotation that aligns the rows with hypercube vertices, from a random initialization."""
    rotation = np.linalg.qr(rng.normal(size=(projected.shape[1],) * 2)).Q
    for _ in range(steps):
        signs = np.where(projected @ rotation > 0, 1.0, -1.0)
        # Regularize towards the previous rotation to stabilize directions with zero variance.
        u, _, vt = np.linalg.svd(projected.T @ signs + 1e-6 * rotation)
        rotation = u @ vt
    return rotation


@dataclass(frozen=True)
class HammingIndex:
    """A multi-index hashing scheme over binary codes.

    Bit ``j`` encodes which side of the hyperplane ``planes[:, j]`` through ``centre`` a unit vector lies on.
    Two vectors are a candidate pair if any of their ``n_tables`` substrings match and their code prefixes
    are within Hamming distance ``radius``. ``recall`` is the fraction of calibration pairs retrieved.
    """

    centre: np.ndarray
    planes: np.ndarray
    substring_bits: int
    n_tables: int
    radius: int
    recall: float

    def bits(self, vectors: RaggedArray) -> np.ndarray:
        return (
            to_unit_vectors(vectors, len(self.centre)) - self.centre
        ) @ self.planes > 0

    def entries(self, vectors: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's bucket per table and its code prefix. Vectors of different lengths share no bucket."""
        bits = self.bits(vectors)
        shape = len(bits), self.n_tables, self.substring_bits
        substrings = bits[:, : self.n_tables * self.substring_bits].reshape(shape)
        table_seeds = mix64(vectors.lengths[:, None] << 32 | np.arange(self.n_tables))
        buckets = mix64(
            table_seeds
            + (substrings @ (1 << np.arange(self.substring_bits))).astype(np.uint64)
        )
        return buckets, np.packbits(bits[:, :SCREEN_BITS], axis=1).view(np.uint64)


def _generate_threshold_partners(
    anchors: np.ndarray, threshold: float, rng: np.random.Generator
) -> np.ndarray:
    """For each unit vector, generate one at cosine similarity ``threshold``, rotated roughly towards another row."""
    targets = rng.permutation(anchors) + 0.1 * normalize_rows(
        rng.normal(size=anchors.shape)
    )
    orthogonal = normalize_rows(
        targets - anchors * (targets * anchors).sum(axis=1, keepdims=True)
    )
    return normalize_rows(
        threshold * anchors + math.sqrt(1 - threshold**2) * orthogonal
    )


def fit_index(
    sample: RaggedArray, n_vectors: int, threshold: float, recall: float, seed: int = 0
) -> HammingIndex:
    """Train the codes on half of a sample and calibrate the hash tables on the other half.

    The substring length is chosen so that ``n_vectors`` give buckets of about ``TARGET_BUCKET_ROWS`` rows.
    Enough tables are used to reach ``recall`` on calibration pairs exactly at the threshold; more similar
    pairs have higher recall. If the code is too short for that, the substrings are shortened, at worst to
    zero bits: all codes then share one bucket, which is slow and logs a warning, but loses no matches.
    """
    rng = np.random.default_rng(seed)
    unit_vectors = to_unit_vectors(sample, np.bincount(sample.lengths).argmax())
    train_vectors = unit_vectors[::2]
    anchors = rng.choice(
        unit_vectors[min(1, len(unit_vectors) - 1) :: 2], CALIBRATION_PAIRS
    )
    mean = train_vectors.mean(axis=0)
    centre = mean * MAX_CENTRE_NORM / max(np.linalg.norm(mean), MAX_CENTRE_NORM)
    centred = train_vectors - centre
    axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -BITS_PER_ROTATION:]

    max_width = max(1, math.ceil(math.log2(n_vectors / TARGET_BUCKET_ROWS)))
    collision_prob = min(1 - math.acos(threshold) / math.pi, 0.99) ** max_width
    n_bits = max(
        SCREEN_BITS,
        max_width
        * TABLE_SAFETY_FACTOR
        * math.log1p(-recall)
        / math.log1p(-collision_prob),
    )
    rotations = [
        learn_rotation(centred @ axes, rng)
        for _ in range(math.ceil(n_bits / axes.shape[1]))
    ]
    planes = axes @ np.hstack(rotations)

    # Perturb both vectors of each calibration pair, so even a small sample covers the surrounding space.
    anchors = _generate_threshold_partners(anchors, threshold, rng)
    partners = _generate_threshold_partners(anchors, threshold, rng)
    bit_diffs = ((anchors - centre) @ planes > 0) != ((partners - centre) @ planes > 0)
    distances = bit_diffs[:, :SCREEN_BITS].sum(axis=1)
    radius = int(np.quantile(distances, 1 - (1 - recall) / 4, method="higher"))
    for width in range(max_width, 0, -1):
        collisions = (
            ~bit_diffs[:, : bit_diffs.shape[1] // width * width]
            .reshape(CALIBRATION_PAIRS, -1, width)
            .any(axis=2)
        )
        cumulative_recall = (
            np.logical_or.accumulate(collisions, axis=1)
            & (distances <= radius)[:, None]
        ).mean(axis=0)
        if cumulative_recall[-1] >= recall:
            n_tables = int(np.argmax(cumulative_recall >= recall)) + 1
            used_planes = planes[:, : max(SCREEN_BITS, n_tables * width)]
            return HammingIndex(
                centre,
                used_planes,
                width,
                n_tables,
                radius,
                float(cumulative_recall[n_tables - 1]),
            )
    log.warning(
        "no tables reach a recall of %s at a cosine of %s, so all codes are compared",
        recall,
        threshold,
    )
    return HammingIndex(
        centre,
        planes[:, :SCREEN_BITS],
        0,
        1,
        radius,
        float(np.mean(distances <= radius)),
    )
