"""Distributed connected components for graphs that do not fit on one machine."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millgain.llm.support.arrays import record_batch
from millgain.operators.joins import join_summary, materialize_with_stats
from millgain.sources.shipping import ship_library
from millgain.sources.workspace import materialize

LINK_SCHEMA = "node long, root long"

# Approximate number of edges each task holds in memory.
LINKS_PER_TASK = 2**20


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each node of an in-memory graph with zero-based node IDs."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return roots


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with star graphs that preserve connectivity."""
    edges = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if edges:
        nodes, local_ids = np.unique(np.concatenate(edges, axis=1), return_inverse=True)
        roots = nodes[find_local_roots(len(nodes), *local_ids)]
        yield record_batch(node=nodes[nodes != roots], root=roots[nodes != roots])


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given undirected ``(node, root)`` edges.

    Component roots have no row of their own. Two steps alternate until only stars remain: each
    partition contracts its edges locally, then pointer jumping redirects every edge to its root's root,
    halving path lengths. Edges are partitioned by their larger endpoint so that a large star does not
    cause skew, and the partition count is recomputed from the edge count on every iteration.
    """
    ship_library(edges.sparkSession)
    edge_stats = materialize_with_stats(
        edges.selectExpr("greatest(node, root) AS node", "least(node, root) AS root")
    )
    edges = edge_stats.frame
    while True:
        partitioned = edges.repartition(
            math.ceil(edge_stats.n_rows / LINKS_PER_TASK) or 1, "node"
        )
        edge_stats = materialize_with_stats(
            partitioned.mapInArrow(_contract_to_stars, LINK_SCHEMA)
        )
        stars = edge_stats.frame
        endpoints = stars.selectExpr(
            "stack(2, node, root, root, NULL) AS (root, above)"
        )
        degrees = endpoints.groupBy("root").agg(
            F.min("above").alias("above"),
            F.count("above").alias("n_above"),
            F.count_if(F.isnull("above")).alias("n_rows"),
        )
        unresolved = materialize_with_stats(
            degrees.where("n_above > 1 OR n_above = 1 AND n_rows > 0").drop("n_above")
        )
        if not unresolved.n_rows:
            return stars
        with_grandparents = join_summary(stars, unresolved.frame, ["root"], "left")
        edges = with_grandparents.selectExpr("node", "coalesce(above, root) AS root")


def min_per_component(stars: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Return each node in ``stars`` with the minimum of ``nodes[column]`` over its component, as ``overall``."""
    members = stars.union(stars.selectExpr("root AS node", "root").distinct())
    member_values = materialize(nodes.select("node", column).join(members, "node"))
    component_mins = member_values.groupBy("root").agg(
        F.min(column).alias("overall"), F.count("*").alias("n_rows")
    )
    return join_summary(member_values.drop(column), component_mins, ["root"]).drop(
        "root"
    )
