"""Test that mined triples match a brute-force ranking of all rows for each anchor."""

from __future__ import annotations

import math
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millgain.llm import hard_negatives
from millgain.llm.hard_negatives import (
    GREATEST,
    LEAST,
    MiningConfig,
    mine_hard_negatives,
    pack,
    stream_triples,
)
from tests.llm.corpora import sort_null_safe, collect_sorted, with_conflicting_columns


def vectors(spark, rows, label_type: str = "int"):
    return spark.createDataFrame(
        list(rows), f"vec_id long, label {label_type}, embedding array<double>"
    )


def brute_force_triples(
    rows, anchor_ids, config: MiningConfig = MiningConfig()
) -> list[tuple]:
    quantized = {
        vec_id: (label, [math.floor(config.scale * x) for x in vector])
        for vec_id, label, vector in rows
    }
    triples = []
    for anchor_id in anchor_ids:
        label, vector = quantized[anchor_id]
        scores = {
            other_id: max(
                LEAST,
                min(
                    sum(x * y for x, y in zip(vector, other_vector, strict=True)),
                    GREATEST,
                ),
            )
            for other_id, (_, other_vector) in quantized.items()
            if other_id != anchor_id and len(other_vector) == len(vector)
        }
        ranking = [
            other_id
            for _, other_id in sorted(
                (-score, other_id) for other_id, score in scores.items()
            )
        ]
        for positive_id in [
            other_id for other_id in ranking if quantized[other_id][0] == label
        ][: config.n_positives]:
            low, high = (
                config.low_percent * scores[positive_id],
                config.high_percent * scores[positive_id],
            )
            candidates = [
                other_id
                for other_id in ranking
                if quantized[other_id][0] != label
                and low <= 100 * scores[other_id] <= high
            ]
            for rank, negative_id in enumerate(
                candidates[: config.n_negatives], start=1
            ):
                triples.append(
                    (
                        anchor_id,
                        positive_id,
                        rank,
                        negative_id,
                        scores[positive_id],
                        scores[negative_id],
                    )
                )
    return sort_null_safe(triples)


def rows_with_ties(n_rows: int) -> list[tuple]:
    """Generate low-cardinality vectors so that scores tie. A third are identical, and half share a label."""
    rng = random.Random(1)
    rows = []
    for vec_id in range(-n_rows // 2, n_rows // 2):
        vector = (
            [rng.randint(-3, 3) / 200 for _ in range(4)]
            if vec_id % 3
            else [0.01, 0.01, 0.0, -0.004]
        )
        rows.append((vec_id, rng.choice([0, 0, 0, 1, 2, vec_id % 40]), vector))
    return rows


@pytest.mark.parametrize(
    ("block", "mining"),
    [
        (2**22, MiningConfig()),
        (150, MiningConfig()),
        (400, MiningConfig(2, 7, 0, 100, 1_000)),
    ],
)
def test_matches_brute_force_for_any_block_size(spark, monkeypatch, block, mining):
    monkeypatch.setattr(hard_negatives, "BLOCK_COMPONENTS", block)
    rows = rows_with_ties(300)
    expected = brute_force_triples(rows, range(-150, 150, 5), mining)
    assert len(expected) > 300
    assert (
        collect_sorted(
            mine_hard_negatives(vectors(spark, rows), F.col("vec_id") % 5 == 0, mining)
        )
        == expected
    )


def test_stream_triples_matches_brute_force_without_pruning():
    rows = rows_with_ties(60)
    quantized = [
        (vec_id, label, [math.floor(256 * x) for x in vector])
        for vec_id, label, vector in rows
    ]
    keys = [
        pack(
            anchor_id,
            sum(x * y for x, y in zip(vector, other_vector, strict=True)),
            other_id,
            label != other_label,
        )
        for anchor_id, label, vector in quantized
        for other_id, other_label, other_vector in quantized
        if other_id != anchor_id
    ]
    assert sort_null_safe(
        stream_triples(sorted(keys), MiningConfig())
    ) == brute_force_triples(rows, range(-30, 30))


@given(
    st.lists(
        st.tuples(
            *[st.integers(LEAST, GREATEST) | st.integers(-2, 2)] * 3, st.booleans()
        )
    )
)
def test_keys_sort_by_anchor_and_descending_score(pairs):
    expected = sorted(pairs, key=lambda pair: (pair[0], -pair[1], pair[3], pair[2]))
    assert sorted(pairs, key=lambda pair: pack(*pair)) == expected


def test_score_bounds_are_inclusive_and_allow_zero(spark):
    scores = [(0, "a", 1), (9, "a", 100), (8, "a", 0), (7, "a", -10)]
    scores += [
        (1, "b", 0),
        (2, "b", 96),
        (3, "b", 95),
        (4, "b", 50),
        (5, "b", 49),
        (6, "b", -7),
    ]
    df = vectors(
        spark,
        [(vec_id, label, [score / 256]) for vec_id, label, score in scores],
        "string",
    )
    expected = [(0, 9, 1, 3, 100, 95), (0, 9, 2, 4, 100, 50), (0, 8, 1, 1, 0, 0)]
    assert collect_sorted(
        mine_hard_negatives(df, F.col("vec_id") == 0)
    ) == sort_null_safe(expected)


def test_handles_edge_case_rows(spark):
    large_value_rows = [
        (1_000, 0, [2.0**24 + 1, 1, 1, 1]),
        (1_001, 0, [2.0**21 + 3, 1, 3, 1]),
        (1_002, 1, [2.0**20 + 9, 1, 1, 7]),
    ]
    other_rows = [
        (1_003, 0, [1e300] * 4),
        (1_010, 0, []),
        (1_011, 0, []),
        (1_012, 1, []),
        (1_020, 0, [0.5] * 50_000),
    ]
    valid_rows = [
        (vec_id, label, [*map(float, vector)])
        for vec_id, label, vector in rows_with_ties(40) + large_value_rows + other_rows
    ]
    valid_vector = [1.0] * 4
    ignored_rows = [
        (None, 0, valid_vector),
        (2_000, None, valid_vector),
        (2_010, 0, None),
        (0, -1, valid_vector),
        *valid_rows[:25],
    ]
    ignored_rows += [
        (2_020, 0, [*valid_vector[1:], value])
        for value in (None, math.nan, math.inf, -math.inf)
    ]
    df = with_conflicting_columns(
        vectors(spark, valid_rows + ignored_rows),
        "score",
        "is_anchor",
        "rank",
        "dimension",
    )
    expected = brute_force_triples(
        valid_rows, [vec_id for vec_id, _, _ in valid_rows if vec_id % 10 == 0]
    )
    assert any(2**53 < row[-1] < GREATEST for row in expected)
    assert (
        collect_sorted(mine_hard_negatives(df, F.col("vec_id") % 10 == 0)) == expected
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, 0, [1.0])], [(0, 0, [1.0])], [(0, 0, [1.0]), (1, 0, [1.0])]]
)
def test_returns_empty_result_when_no_triples_exist(spark, rows):
    result = mine_hard_negatives(vectors(spark, rows), F.col("vec_id") == 0)
    assert result.collect() == [] and len(result.columns) == 6
