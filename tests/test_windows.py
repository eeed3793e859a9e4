"""Tests for range joins with too many windows to broadcast, as happens with a long history."""

from __future__ import annotations

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from millgain.operators import joins
from millgain.operators.windows import Windows, lookahead
from millgain.queries import available_queries
from millgain.session import temporary_conf
from tests.compare import to_multiset
from tests.plants import TICK, at, frame

HALF_HOUR = timedelta(minutes=30)
ROW_SCHEMA = "n_molino long, ts timestamp_ntz"


@pytest.fixture(autouse=True)
def too_many_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins.MaterializedFrame, "is_small", False)
    with temporary_conf(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        yield


def create_half_hour_windows(
    spark, starts: list[tuple], key_col: str = "n_molino", key_type: str = "long"
) -> Windows:
    return Windows(
        frame(spark, starts, f"{key_col} {key_type}, start timestamp_ntz"),
        key_col,
        after=lookahead("start", 30),
    )


def count_shuffled_rows(node) -> int:
    """Count the shuffle records written by a node of an already executed plan and its descendants."""
    node_count = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName() == "Exchange"
        else 0
    )
    return node_count + sum(
        count_shuffled_rows(node.children().apply(i))
        for i in range(node.children().size())
    )


def test_rows_far_from_all_windows_are_not_shuffled(spark):
    rows = [(1, at("00:00") + timedelta(minutes=i)) for i in range(10_000)]
    windows = create_half_hour_windows(
        spark, [(2, at("00:00")), (1, at("02:10")), (2, at("00:00", day=7))]
    )
    filtered_df = windows.restrict(frame(spark, rows, ROW_SCHEMA))
    assert to_multiset(filtered_df) == to_multiset(rows[130:161])
    assert (
        0 < count_shuffled_rows(filtered_df._jdf.queryExecution().executedPlan()) < 500
    )


def test_partition_count_scales_with_windows_beyond_session_default(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_SHARE_BYTES", 2_000)
    starts = [(1, at("00:00") + timedelta(hours=i)) for i in range(1_000)]
    joined_df = create_half_hour_windows(spark, starts).join(
        frame(spark, starts, ROW_SCHEMA)
    )
    partition_sizes = to_multiset(joined_df.select(F.spark_partition_id()))
    assert partition_sizes.total() == len(starts) and max(partition_sizes.values()) < 50


@pytest.mark.parametrize("max_words", [1, 2**20])
@pytest.mark.parametrize(
    ("owner", "kind", "one", "other"),
    [("n_molino", "long", 1, 2), ("tag", "string", "a", "a ")],
)
def test_range_joins_match_brute_force_results(
    spark, monkeypatch, max_words, owner, kind, one, other
):
    monkeypatch.setattr(joins, "MAX_SCREEN_WORDS", max_words)
    starts = [
        (one, at("01:45")),
        (one, at("01:45")),
        (one, at("02:00")),
        (other, at("05:30")),
    ]
    windows = create_half_hour_windows(
        spark, [*starts, (None, at("03:00")), (one, None)], owner, kind
    )
    times = [
        at("00:00") + timedelta(minutes=15 * i) + TICK * offset
        for i in range(32)
        for offset in (-1, 0, 0, 1)
    ]
    rows = [(key, ts) for key in (one, other, None) for ts in times]
    df = frame(spark, [*rows, (one, None)], f"{owner} {kind}, ts timestamp_ntz")

    pairs = [
        (key, ts, start)
        for key, ts in rows
        for window_key, start in starts
        if key == window_key
    ]
    matches = [
        (key, ts, start) for key, ts, start in pairs if start <= ts <= start + HALF_HOUR
    ]
    in_window = {(key, ts) for key, ts, _ in matches}
    in_extended_window = {
        (key, ts)
        for key, ts, start in pairs
        if start.replace(minute=0) <= ts <= start + HALF_HOUR
    }
    assert to_multiset(windows.join(df).select(owner, "ts", "start")) == to_multiset(
        matches
    )
    assert to_multiset(windows.restrict(df)) == to_multiset(
        row for row in rows if row in in_window
    )
    assert to_multiset(windows.restrict_from_the_hour(df)) == to_multiset(
        row for row in rows if row in in_extended_window
    )
    assert to_multiset(windows.exclude(df)) == to_multiset(
        row for row in rows if row not in in_window
    )
