"""Test that the index finds the same near-duplicates as a brute-force all-pairs comparison."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from millgain.llm import embedding_dedup
from millgain.llm.binary_codes import fit_index, learn_rotation, normalize_rows
from millgain.llm.crowds import find_dense_clusters
from millgain.llm.embedding_dedup import find_near_duplicate_vectors
from millgain.llm.support.arrays import RaggedArray
from tests.llm.corpora import sort_null_safe, collect_sorted, with_conflicting_columns

NAN, INFINITY = float("nan"), float("inf")


def embeddings(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id long, embedding array<double>"
    ).coalesce(3)


def rotate_vectors(
    vectors: np.ndarray, cosines: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def brute_force_duplicates(vectors: np.ndarray) -> list[tuple]:
    adjacency = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95
    roots = np.arange(len(vectors))
    while not np.array_equal(
        new_roots := np.where(adjacency, roots, len(roots)).min(axis=1), roots
    ):
        roots = new_roots
    return [
        (i, int(adjacency[i].sum()) - 1, int(root), bool(i == root))
        for i, root in enumerate(roots)
    ]


def run_dedup(spark, vectors: np.ndarray) -> list[tuple]:
    return sorted(
        collect_sorted(
            find_near_duplicate_vectors(embeddings(spark, enumerate(vectors.tolist())))
        )
    )


def to_ragged(vectors: np.ndarray) -> RaggedArray:
    return RaggedArray.of_lengths(vectors.ravel(), [vectors.shape[1]] * len(vectors))


@pytest.mark.parametrize(("dimension", "offset"), [(64, 0.0), (200, 0.8)])
def test_recall_of_pairs_just_above_threshold(spark, dimension, offset):
    rng = np.random.default_rng(1)
    bases = normalize_rows(rng.normal(size=(2_000, dimension)) + offset)
    vectors = np.vstack(
        [bases, 3 * rotate_vectors(bases, rng.uniform(0.945, 0.96, len(bases)), rng)]
    )
    actual, expected = (
        np.array([row[1] for row in rows])
        for rows in (run_dedup(spark, vectors), brute_force_duplicates(vectors))
    )
    assert (actual <= expected).all() and actual.sum() >= 0.98 * expected.sum() > 2_000


@pytest.fixture
def small_tiles(monkeypatch):
    for name, size in (("PART_ROWS", 64), ("VECTOR_PART_ROWS", 64), ("STRIP_ROWS", 24)):
        monkeypatch.setattr(embedding_dedup, name, size)


def test_loose_cluster_is_tiled_once_not_per_hash_table(spark, monkeypatch):
    rng = np.random.default_rng(7)
    cluster_size = 4_000
    compare_tiles = embedding_dedup.compare_tiles
    row_counts = []

    def compare_tiles_spy(members, partners, *args):
        row_counts.append(members.select(F.explode(partners)).count())
        return compare_tiles(members, partners, *args)

    monkeypatch.setattr(embedding_dedup, "compare_tiles", compare_tiles_spy)
    monkeypatch.setattr(embedding_dedup, "PART_ROWS", 64)
    centroid = normalize_rows(rng.normal(size=(1, 64)))
    vectors = rotate_vectors(
        centroid[[0] * cluster_size], rng.uniform(0.97, 0.98, cluster_size), rng
    )
    assert run_dedup(spark, vectors) == brute_force_duplicates(vectors)
    n_codes, n_vectors = row_counts
    assert n_codes < 2 * cluster_size and n_vectors == cluster_size


def clustered_vectors(rng: np.random.Generator) -> np.ndarray:
    """Generate a dense cluster with border points, a partly overlapping cluster, an isolated cluster and noise."""
    random_vectors = normalize_rows(rng.normal(size=(500, 32)))
    nearby_centroid = rotate_vectors(random_vectors[:1], np.array([0.952]), rng)
    centroids = np.repeat(
        np.vstack([random_vectors[:2], nearby_centroid]), [400, 150, 200], axis=0
    )
    core_points = rotate_vectors(
        centroids, rng.uniform(0.99, 0.999, len(centroids)), rng
    )
    border_points = rotate_vectors(
        random_vectors[[0] * 60], rng.uniform(0.95, 0.99, 60), rng
    )
    return np.vstack([core_points, border_points, random_vectors[2:]])


def test_cluster_cores_are_fully_connected_and_exclude_other_dimensions():
    vectors = clustered_vectors(np.random.default_rng(6))
    clusters = find_dense_clusters(to_ragged(vectors), 0.95, min_share=0.05)
    cores = clusters.cores(to_ragged(vectors * 1e300)).fill_null(0).to_numpy()
    assert np.mean(cores[:750] < 0) > 0.9 and not cores[810:].any()
    assert all(
        (vectors[cores == core] @ vectors[cores == core].T).min() >= 0.95
        for core in set(cores) - {0}
    )
    assert clusters.cores(
        to_ragged(np.pad(vectors, [(0, 0), (0, 1)]))
    ).null_count == len(vectors)


def test_counts_each_pair_once_with_overlapping_clusters_and_duplicates(
    spark, small_tiles
):
    rng = np.random.default_rng(6)
    distinct_vectors = clustered_vectors(rng)
    vectors = rng.permutation(
        np.vstack([distinct_vectors, distinct_vectors[[3, 450, 760] * 20]])
    )
    assert run_dedup(spark, vectors) == brute_force_duplicates(vectors)


def test_long_2d_chain_forms_one_connected_component(spark):
    angles = np.random.default_rng(3).permutation(20) * 0.25
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    assert run_dedup(spark, vectors) == brute_force_duplicates(vectors)


def test_rotation_reduces_quantization_error_and_bits_are_balanced():
    rng = np.random.default_rng(4)
    vectors = normalize_rows(
        rng.normal(size=(3_000, 16)) * np.geomspace(3, 0.3, 16) + 0.4
    )
    errors = []
    for n_iterations in (0, 30):
        rotated = vectors @ learn_rotation(
            vectors, np.random.default_rng(5), n_iterations
        )
        errors.append(np.linalg.norm(np.sign(rotated) - rotated))
    assert errors[1] < errors[0] and np.allclose(np.linalg.norm(rotated, axis=1), 1)
    small_index, large_index = (
        fit_index(to_ragged(vectors), n_vectors, 0.95, 0.99)
        for n_vectors in (3_000, 10**7)
    )
    assert np.abs(small_index.bits(to_ragged(vectors)).mean(axis=0) - 0.5).max() < 0.06
    assert (
        large_index.substring_bits > small_index.substring_bits + 8
        and min(small_index.recall, large_index.recall) >= 0.99
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, NAN],
        [1.0, INFINITY],
    ] * 2
    duplicate_rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1.1e300]),
        (None, [1e-300, 1e-300]),
    ]
    other_rows = [(22, [1.0, 1.0, 0.0]), (23, [1.0, 1.0, 0.1]), (None, [-1.0, 1.0])]
    df = with_conflicting_columns(
        embeddings(spark, [*enumerate(invalid_vectors), *duplicate_rows, *other_rows]),
        "digest",
        "n_links",
        "kept",
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))]
    expected += [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    expected += [(22, 1, 22, True), (23, 1, 22, False), (None, 0, None, True)]
    assert collect_sorted(find_near_duplicate_vectors(df)) == sort_null_safe(expected)


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_handles_at_most_one_distinct_vector(spark, n_rows):
    assert run_dedup(spark, np.ones((n_rows, 4))) == [
        (vec_id, n_rows - 1, 0, vec_id == 0) for vec_id in range(n_rows)
    ]
