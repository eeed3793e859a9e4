"""Find near-duplicate vectors using multi-index Hamming search and exact reranking.

1. Identical vectors are deduplicated into one node with a row count.
2. An index is fitted on a bounded sample (see ``binary_codes``) and used to encode every node. Only the
   codes are shuffled to the hash tables, where codes within the Hamming radius of each other form cells.
3. Overlapping cells are merged into candidate groups and joined to the original vectors. Cosine similarity
   is computed in tiles, which return per-node link counts and a spanning star instead of all pairs.

A dense cluster of near-duplicates would produce a quadratic number of pairs in every table. To avoid that,
codes near the centre of an oversized bucket form a cell without pairwise comparison, and cells are merged
across tables so the cluster is tiled once. Vectors in its core (see ``crowds``) are guaranteed to link, so
their links are only counted, and they are compared only with vectors outside the core.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millgain.llm.binary_codes import SCREEN_BITS, HammingIndex, fit_index
from millgain.llm.crowds import DenseClusters, find_dense_clusters
from millgain.llm.support.arrays import RaggedArray, record_batch
from millgain.llm.support.components import (
    connected_components,
    min_per_component,
    find_local_roots,
)
from millgain.llm.support.texts import iter_blocks
from millgain.llm.support.tiles import (
    NON_CORE_PARTNERS_EXPR,
    with_core_aware_parts,
    compare_tiles,
    join_groups,
    merge_overlapping_buckets,
)
from millgain.operators.joins import (
    MaterializedFrame,
    join_summary,
    materialize_with_stats,
)
from millgain.sources.shipping import ship_library
from millgain.sources.workspace import materialize

VECTOR_KEY = ["digest", "check"]

# Rows per tile part, for binary codes and for vectors. Cosine similarity is computed in strips of rows.
PART_ROWS = 512
VECTOR_PART_ROWS, STRIP_ROWS = 4_096, 256

# Sentinel core id for codes near the centre of their bucket.
DENSE_CORE_ID = -(2**62)


@dataclass(frozen=True)
class SearchConfig:
    """Search settings. Two vectors are linked if their cosine similarity is at least ``threshold``.

    The index is fitted on at most ``sample_rows`` distinct vectors, and sized to reach the target
    ``recall`` for pairs exactly at the threshold.
    """

    threshold: float = 0.95
    recall: float = 0.995
    sample_rows: int = 8_192
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or not 0 < self.recall < 1
            or self.sample_rows < 1
        ):
            raise ValueError(
                "threshold and recall must be shares, and the sample needs a row"
            )


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return F.coalesce(
        is_finite & F.exists(vector, lambda value: value != 0), F.lit(False)
    )


def _candidate_pair_mask(tile: pa.RecordBatch) -> np.ndarray:
    """Return a mask of pairs across the tile's two parts (or within its only part) that share no core."""
    cores = pc.coalesce(tile["core"], tile["node"]).to_numpy()
    parts = tile["part"].to_numpy()
    different_core = cores[:, None] != cores
    return (
        different_core
        if tile["low"][0] == tile["high"][0]
        else different_core & (parts[:, None] != parts)
    )


def _screen(radius: int, tile: pa.RecordBatch) -> pa.RecordBatch:
    """Return the nodes that have a neighbour within the Hamming radius, each with its cell's minimum digest."""
    tile = tile.sort_by("digest")
    words = (
        RaggedArray.of_lists(tile["code"])
        .values.view(np.uint64)
        .reshape(len(tile), -1)
        .T
    )
    is_neighbour = (
        sum(np.bitwise_count(word[:, None] ^ word) for word in words) <= radius
    ) & _candidate_pair_mask(tile)
    pivots = tile["digest"].take(
        find_local_roots(len(tile), *np.nonzero(np.triu(is_neighbour)))
    )
    return record_batch(pivot=pivots, node=tile["node"]).filter(
        is_neighbour.any(axis=1)
    )


def _shared_group_mask(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Return a mask of the ``(left, right)`` row pairs that share at least one group."""
    common_groups = np.intersect1d(left.values, right.values)
    memberships = [
        np.zeros((len(side), len(common_groups)), np.float32) for side in (left, right)
    ]
    for side, matrix in zip((left, right), memberships, strict=True):
        is_shared = np.isin(side.values, common_groups)
        matrix[
            side.owners[is_shared],
            np.searchsorted(common_groups, side.values[is_shared]),
        ] = 1
    return memberships[0] @ memberships[1].T > 0


def _rerank(threshold: float, tile: pa.RecordBatch) -> pa.RecordBatch:
    """Return each linked node's tile-local root and link count, excluding pairs counted in an earlier group."""
    tile = tile.sort_by("node")
    vectors = (
        RaggedArray.of_lists(tile["embedding"])
        .values.astype(np.float64)
        .reshape(len(tile), -1)
    )
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    norms = np.linalg.norm(vectors, axis=1)
    row_counts = tile["n_rows"].to_numpy().astype(np.float64)
    cores = pc.coalesce(tile["core"], tile["node"]).to_numpy()
    earlier_groups = RaggedArray.of_lists(tile["earlier"])
    low_indices, high_indices = (
        np.flatnonzero(pc.equal(tile["part"], tile[side])) for side in ("low", "high")
    )
    high_vectors = vectors[high_indices]
    is_single_part = tile["low"][0] == tile["high"][0]

    roots = np.arange(len(tile))
    n_links = np.zeros(len(tile))
    for start in range(0, len(low_indices), STRIP_ROWS):
        right_start = start * is_single_part
        left = low_indices[start : start + STRIP_ROWS]
        right = high_indices[right_start:]
        linked = (
            vectors[left]
            @ high_vectors[right_start:].T
            / np.outer(norms[left], norms[right])
            >= threshold
        )
        linked &= (cores[left, None] != cores[right]) & ~_shared_group_mask(
            earlier_groups.take(left), earlier_groups.take(right)
        )
        if is_single_part:
            linked &= left[:, None] < right
        n_links[left] += linked @ row_counts[right]
        n_links[right] += row_counts[left] @ linked
        src, dst = np.nonzero(linked & (roots[left, None] != roots[right]))
        roots = find_local_roots(len(tile), roots[left[src]], roots[right[dst]])[roots]
    links = record_batch(
        node=tile["node"],
        root=tile["node"].take(roots),
        n_links=n_links.astype(np.int64),
    )
    return links.filter(n_links > 0)


def _sample_vectors(nodes: MaterializedFrame, config: SearchConfig) -> RaggedArray:
    """Sample the vectors with the smallest digests, prefiltering to keep most rows out of the sort."""
    fraction = min(1.0, 2 * config.sample_rows / nodes.n_rows)
    max_digest = max(
        nodes.figures["least_digest"], int((2**64 - 2**12) * fraction) - 2**63
    )
    sample = (
        nodes.frame.where(F.col("digest") <= max_digest)
        .orderBy(*VECTOR_KEY)
        .limit(config.sample_rows)
    )
    return RaggedArray.of_lists(
        sample.select("embedding").toArrow()["embedding"].combine_chunks()
    )


def _encode(
    nodes: DataFrame, index: HammingIndex, clusters: DenseClusters
) -> DataFrame:
    """Replace each node's vector with its ``code``, ``buckets`` and ``core``."""
    passthrough_cols = ["node", "digest", "n_rows"]

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, "embedding"):
            vectors = RaggedArray.of_lists(block["embedding"])
            buckets, codes = (
                RaggedArray.of_lengths(
                    rows.ravel(), [rows.shape[1]] * len(rows)
                ).to_lists()
                for rows in index.entries(vectors)
            )
            passthrough = {name: block[name] for name in passthrough_cols}
            yield record_batch(
                **passthrough, core=clusters.cores(vectors), code=codes, buckets=buckets
            )

    ship_library(nodes.sparkSession)
    schema = "node long, digest long, n_rows long, core long, code array<long>, buckets array<long>"
    return materialize(
        nodes.select(*passthrough_cols, "embedding").mapInArrow(encode_batches, schema)
    )


def _assign_parts(members: DataFrame, part_rows: int) -> DataFrame:
    return with_core_aware_parts(members, F.col("core"), F.lit(1), part_rows)


def _mark_dense_cores(entries: DataFrame, radius: int) -> DataFrame:
    """Set ``core`` to ``DENSE_CORE_ID`` for the entries of an oversized bucket within ``radius`` of its centre.

    The centre is the bitwise majority of three members sampled by hash, which limits the effect of one outlier.
    """
    centres, distance_terms = [], []
    for word in range(SCREEN_BITS // 64):
        a, b, c = (
            f"min_by(code[{word}], xxhash64(digest, {seed}))" for seed in range(3)
        )
        centres.append(
            F.expr(f"({a} & {b}) | ({a} & {c}) | ({b} & {c}) AS centre_{word}")
        )
        distance_terms.append(f"bit_count(code[{word}] ^ centre_{word})")
    oversized_buckets = (
        entries.groupBy("group")
        .agg(F.count("*").alias("n_rows"), *centres)
        .where(F.col("n_rows") > PART_ROWS)
    )
    core = F.expr(
        f"if({' + '.join(distance_terms)} <= {radius}, {DENSE_CORE_ID}, core)"
    )
    return (
        join_groups(entries, oversized_buckets, "left")
        .withColumn("core", core)
        .select(entries.columns)
    )


def _build_candidate_groups(encoded: DataFrame, radius: int) -> DataFrame:
    """Return ``(group, node)`` rows such that every pair retrieved by the index shares a group or a core."""
    entries = _mark_dense_cores(
        encoded.selectExpr(
            "node", "digest", "core", "code", "explode(buckets) AS group"
        ),
        radius,
    )
    with_parts = _assign_parts(entries, PART_ROWS)
    cells = compare_tiles(
        with_parts,
        F.expr(NON_CORE_PARTNERS_EXPR),
        partial(_screen, radius),
        "pivot long, node long",
    )
    dense_entries = entries.where(F.col("core") == DENSE_CORE_ID).select(
        "group", "node", "digest"
    )
    pivots = dense_entries.groupBy("group").agg(
        F.min("digest").alias("pivot"), F.count("*").alias("n_rows")
    )
    return merge_overlapping_buckets(
        cells.union(join_groups(dense_entries, pivots).select("pivot", "node"))
    )


def _find_reranked_links(
    nodes: DataFrame, groups: DataFrame, cores: DataFrame, threshold: float
) -> DataFrame:
    """Find links between nodes that share no core. Each pair counts only in its lowest-id shared group."""
    memberships = groups.groupBy("node").agg(
        F.sort_array(F.collect_list("group")).alias("groups")
    )
    exploded = memberships.join(cores, "node", "left").selectExpr(
        "*", "posexplode(groups) AS (place, group)"
    )
    members = materialize(
        exploded.selectExpr(
            "node", "core", "group", "slice(groups, 1, place) AS earlier"
        )
    )
    with_vectors = _assign_parts(members, VECTOR_PART_ROWS).join(
        nodes.select("node", "n_rows", "embedding"), "node"
    )
    return compare_tiles(
        with_vectors,
        F.expr(NON_CORE_PARTNERS_EXPR),
        partial(_rerank, threshold),
        "node long, root long, n_links long",
    )


def _find_core_links(cores: DataFrame) -> DataFrame:
    """Count links within each core. There are at most ``crowds.MAX_SEEDS`` cores, so their sizes are broadcast."""
    core_sizes = cores.groupBy("core").agg(F.sum("n_rows").alias("n_in_core"))
    return cores.join(F.broadcast(core_sizes), "core").selectExpr(
        "node", "core AS root", "n_in_core - n_rows AS n_links"
    )


def _find_links(nodes: MaterializedFrame, config: SearchConfig) -> DataFrame:
    """Return ``(node, root, n_links)`` edges that span the connected components.

    Summing ``n_links`` per node gives its total links with other nodes.
    """
    sample = _sample_vectors(nodes, config)
    index = fit_index(
        sample, nodes.n_rows, config.threshold, config.recall, config.seed
    )
    encoded = _encode(
        nodes.frame,
        index,
        find_dense_clusters(sample, config.threshold, PART_ROWS / nodes.n_rows),
    )
    cores = encoded.where("core IS NOT NULL").select("node", "core", "n_rows")
    reranked = _find_reranked_links(
        nodes.frame,
        _build_candidate_groups(encoded, index.radius),
        cores,
        config.threshold,
    )
    return materialize(reranked.unionByName(_find_core_links(cores)))


def find_near_duplicate_vectors(
    embeddings: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each ``(vec_id, embedding)`` row.

    ``n_links`` is the number of other rows linked to it by double-precision cosine similarity. Identical
    vectors always link, and pairs below the threshold never do. ``component_id`` is the minimum id in
    the row's connected component, and ``kept`` is true if that is the row's own id.

    Vectors that are null, empty, all zero, or contain a null or non-finite value have no links. Vectors
    of different dimensions never link to each other. Duplicate rows count as identical vectors. Rows with
    a null id also link; if the component has no non-null id, ``component_id`` is null and the row is kept.
    Other columns are ignored, and empty input gives empty output.
    """
    valid_vector = F.when(
        _is_valid_vector(F.col("embedding")), F.col("embedding")
    ).alias("embedding")
    digests = {
        "digest": F.xxhash64("embedding"),
        "check": F.xxhash64(F.lit(1), "embedding"),
    }
    hashed = embeddings.select(F.col("vec_id").cast("long"), valid_vector).withColumns(
        digests
    )
    by_vector = hashed.where("embedding IS NOT NULL").groupBy(*VECTOR_KEY, "embedding")
    deduplicated = by_vector.agg(
        F.count("*").alias("n_rows"), F.min("vec_id").alias("least_id")
    )
    materialized = materialize_with_stats(
        deduplicated.withColumn("node", F.monotonically_increasing_id()),
        least_digest="min(digest)",
    )
    nodes = materialized.frame

    summary = nodes.selectExpr(
        *VECTOR_KEY, "n_rows", "n_rows - 1 AS n_links", "least_id"
    )
    if materialized.n_rows > 1:
        links = _find_links(materialized, search)
        degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        min_ids = min_per_component(connected_components(links), nodes, "least_id")
        summary = nodes.join(degrees.join(min_ids, "node"), "node", "left").selectExpr(
            *VECTOR_KEY,
            "n_rows",
            "n_rows - 1 + zeroifnull(n_links) AS n_links",
            "coalesce(overall, least_id) AS least_id",
        )
    labelled = join_summary(
        hashed.drop("embedding"), summary.where("n_links > 0"), VECTOR_KEY, "left"
    )
    return labelled.selectExpr(
        "vec_id",
        "zeroifnull(n_links) AS n_links",
        "coalesce(least_id, vec_id) AS component_id",
        "vec_id <=> coalesce(least_id, vec_id) AS kept",
    )
