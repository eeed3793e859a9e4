"""Test that the shared helpers return the same rows when their work is split across many tasks."""

from __future__ import annotations

import random
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from millgain.llm.support import components
from millgain.llm.support.arrays import span_hashes
from millgain.llm.support.components import connected_components
from millgain.llm.support.frames import scratch_tables
from millgain.llm.support.prefix_sums import prefix_sums
from millgain.llm.support.tiles import NON_CORE_PARTNERS_EXPR, with_core_aware_parts
from millgain.session import temporary_conf
from tests.llm.corpora import collect_sorted


@pytest.fixture
def divided(spark):
    with temporary_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield spark


def test_connected_components_of_chains_and_star_centered_on_max_node(
    divided, monkeypatch
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 150)
    shuffled = random.Random(1).sample(range(1_000, 1_060), 60)
    star_edges = [(3_000, leaf) for leaf in range(2_000, 3_000)]
    edges = [*pairwise(range(60)), *pairwise(shuffled), *star_edges, (9_000, 9_000)]
    components_df = connected_components(
        divided.createDataFrame(edges * 2, "node long, root long")
    )
    members = {0: range(1, 60), 1_000: range(1_001, 1_060), 2_000: range(2_001, 3_001)}
    assert sorted(collect_sorted(components_df)) == [
        (node, root) for root, nodes in members.items() for node in nodes
    ]


def test_prefix_sums_match_window_sum_per_group(divided):
    df = divided.range(5_000).selectExpr(
        "hash(id) AS place", "greatest(id % 9, 6) AS kind", "id % 17 AS amount"
    )
    exclusive_sum = F.sum("amount").over(
        Window.partitionBy("kind").orderBy("place")
    ) - F.col("amount")
    assert collect_sorted(
        prefix_sums(df, F.col("amount"), ["place"], ["kind"])
    ) == collect_sorted(df.select("*", exclusive_sum))


def test_tiles_cover_all_pairs_except_within_core(divided):
    members_df = divided.range(9_000).selectExpr(
        "id AS node",
        "id % 3 AS group",
        "IF(id % 3 = 0 OR id % 3 = 1 AND id > 450, -1, NULL) AS core",
    )
    paired_df = with_core_aware_parts(
        members_df, F.col("core"), F.lit(1), 100
    ).withColumn("partner", F.explode(F.expr(NON_CORE_PARTNERS_EXPR)))
    tile_counts_df = paired_df.groupBy("group").agg(
        F.count_distinct(F.least("part", "partner"), F.greatest("part", "partner"))
    )
    assert collect_sorted(tile_counts_df) == [(1, 29 * 2 + 3), (2, 30 * 31 // 2)]


def test_scratch_tables_are_cleaned_up_on_failure(spark):
    with pytest.raises(KeyboardInterrupt), scratch_tables(
        spark, "trial"
    ) as materialize:
        file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert file.exists()
        raise KeyboardInterrupt
    scratch_dir = file.parent.parent
    assert not scratch_dir.exists() and scratch_dir.parent.exists()


def test_span_hashes_are_equal_iff_bytes_are_equal():
    data = np.random.default_rng(2).choice(np.array([0, 0, 0, 97], np.uint8), 150)
    starts, ends = np.triu_indices(len(data) + 1)
    contents = [
        data[start:end].tobytes() for start, end in zip(starts, ends, strict=True)
    ]
    hashes = span_hashes(data, starts, ends).tolist()
    assert (
        len(set(contents))
        == len(set(hashes))
        == len(set(zip(contents, hashes, strict=True)))
    )
