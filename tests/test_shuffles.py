"""Tests for the number of shuffles and writes that each job performs."""

from __future__ import annotations

import re
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from millgain.jobs import corrections
from millgain.jobs.corrections import ReadingHistory
from millgain.jobs.ingestion import Delivery, Ingestion
from millgain.models.counterfactual import exposures_to_other_runs
from millgain.operators import joins, tasks
from millgain.operators.overlaps import overlapping_gain_cells
from millgain.schemas import LATE_READINGS, READINGS
from millgain.session import temporary_conf
from millgain.streaming.landing import LandingJob
from millgain.streaming.pairing import ValidReadingsJob
from tests.compare import to_multiset
from tests.plants import at, frame, scan

ONE = at("01:00")
TWO = at("02:00")
THREE = at("03:00")


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def n_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.fixture
def writes(spark, monkeypatch):
    """Capture the physical plan of each write by table, with broadcasting disabled for all but the catalog."""
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        plans.setdefault(Path(path).parent.name, []).append(
            get_executed_plan(writer._df)
        )
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    monkeypatch.setattr(joins.MaterializedFrame, "is_small", False)
    with temporary_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield plans


def test_ingesting_readings_with_corrections_shuffles_and_writes_once(
    spark, example, store, writes
):
    readings = frame(spark, scan(1, ONE, 200, n_low=0), READINGS)
    job = Ingestion(example, store)
    job.ingest(
        Delivery(
            "monday",
            readings,
            frame(spark, [(ONE, "T1.FEED", 210.0, TWO)], LATE_READINGS),
        )
    )
    assert to_multiset(job.readings.read()) == to_multiset(
        [(ONE, "T1.FEED", 210, "replaced"), (ONE, "T1.HI", 250, "kept")]
    )
    assert list(map(n_shuffles, writes["reading_history"])) == [1]


def test_merge_shuffles_and_sorts_stored_readings_once(spark, store, writes):
    history = ReadingHistory(store)
    history.add(
        frame(spark, [(ONE, "a", 1.0), (ONE, "a", 2.0), (TWO, "a", 3.0)], READINGS)
    )
    history.merge(
        frame(spark, [(ONE, "a", 0.5, TWO), (ONE, "b", 6.0, TWO)], LATE_READINGS),
        "monday",
    )
    plan = writes["reading_history"][-1]
    assert n_shuffles(plan) == plan.count("Sort [") == 1
    history.add(frame(spark, [(ONE, "b", 7.0)], READINGS))
    expected = [
        (ONE, "a", 0.5, "replaced"),
        (ONE, "b", 6.0, "inserted"),
        (TWO, "a", 3.0, "kept"),
    ]
    assert to_multiset(history.read()) == to_multiset(expected)


def test_merge_splits_or_replaces_skewed_keys(spark, store, monkeypatch):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 500)
    history = ReadingHistory(store)
    skewed_rows = [(ONE, tag, float(value)) for tag in "ab" for value in range(4_000)]
    history.add(frame(spark, skewed_rows, READINGS))
    history.merge(frame(spark, [(ONE, "b", 0.5, THREE)], LATE_READINGS), "monday")
    assert to_multiset(history.read()) == to_multiset(
        [(*row, "kept") for row in skewed_rows[:4_000]] + [(ONE, "b", 0.5, "replaced")]
    )
    (folder,) = store.paths("reading_history")
    assert (
        max(pq.read_metadata(path).num_rows for path in Path(folder).glob("part-*"))
        < 4_000 / 3
    )


# Enough distinct readings in one day partition to exceed the small-file threshold.
SKEWED_DAY_ROWS = [(ONE + timedelta(seconds=i), "a", i**0.5) for i in range(10_000)]


@pytest.fixture
def busy_history(spark, store) -> ReadingHistory:
    history = ReadingHistory(store)
    history.add(frame(spark, SKEWED_DAY_ROWS, READINGS))
    return history


def test_merge_skips_shuffle_for_most_uncorrected_readings(
    spark, busy_history, writes, monkeypatch
):
    row_counts = []
    original_gather = corrections.gather

    def gather_spy(table, df, *keys):
        row_counts.append(df.count())
        return original_gather(table, df, *keys)

    monkeypatch.setattr(corrections, "gather", gather_spy)
    busy_history.merge(
        frame(
            spark,
            [(ts, tag, -1.0, THREE) for ts, tag, _ in SKEWED_DAY_ROWS[:100]],
            LATE_READINGS,
        ),
        "monday",
    )
    expected = [(ts, tag, -1.0, "replaced") for ts, tag, _ in SKEWED_DAY_ROWS[:100]]
    assert to_multiset(busy_history.read()) == to_multiset(
        expected + [(*row, "kept") for row in SKEWED_DAY_ROWS[100:]]
    )
    assert sum(row_counts) < 500
    assert list(map(n_shuffles, writes["reading_history"])) == [1, 0]


@pytest.mark.parametrize("max_words", [1, 2**20])
def test_merges_into_large_files_preserve_rows_and_bound_file_count(
    spark, store, monkeypatch, max_words
):
    monkeypatch.setattr(joins, "MAX_SCREEN_WORDS", max_words)
    history = ReadingHistory(store)
    edge_cases = [
        (ONE, None, 1.0),
        (None, "a", 1.0),
        (ONE, "a ", None),
        SKEWED_DAY_ROWS[-1],
    ]
    history.add(
        frame(spark, SKEWED_DAY_ROWS + edge_cases + [(ONE, "a", 9.0)], READINGS)
    )
    history.merge(
        frame(
            spark,
            [(ts, tag, -1.0, THREE) for ts, tag, _ in SKEWED_DAY_ROWS[:50]],
            LATE_READINGS,
        ),
        "monday",
    )
    late_df = frame(
        spark,
        [(SKEWED_DAY_ROWS[1][0], "a", -2.0, TWO), (ONE, "b", 4.0, TWO)],
        LATE_READINGS,
    )
    history.merge(
        late_df, "tuesday", readings=frame(spark, [(ONE, "a", 8.0)], READINGS)
    )
    expected = [(ts, tag, -1.0, "replaced") for ts, tag, _ in SKEWED_DAY_ROWS[:50]] + [
        (ONE, "b", 4.0, "inserted")
    ]
    assert to_multiset(history.read()) == to_multiset(
        expected + [(*row, "kept") for row in SKEWED_DAY_ROWS[50:] + edge_cases]
    )
    (folder,) = store.paths("reading_history", [str(ONE.date())])
    assert len(list(Path(folder).glob("part-*"))) <= 2


def test_merge_failure_during_copy_leaves_table_unchanged(
    spark, busy_history, monkeypatch
):
    original_parquet = DataFrameWriter.parquet

    def fail_if_path_exists(writer, path):
        if Path(path).exists():
            raise OSError("disk full")
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", fail_if_path_exists)
    with pytest.raises(OSError, match="disk full"):
        busy_history.merge(
            frame(spark, [(ONE, "a", -1.0, TWO)], LATE_READINGS), "monday"
        )
    busy_history.store.reload()
    assert to_multiset(busy_history.read()) == to_multiset(
        [(*row, "kept") for row in SKEWED_DAY_ROWS]
    )


def test_streaming_readings_are_deduplicated_in_write_shuffle(
    spark, example, store, writes
):
    job = LandingJob(example, store)
    rows = [(ONE, "a", 0.0), (ONE, "a", 2.0), (TWO, "a", 2.0)]
    for batch in ([(ONE, "a", -0.0), *rows[:2] * 2], rows[:1] + rows[1:] * 4_000):
        job.absorb(job.prepare(example.using(readings=frame(spark, batch, READINGS))))
    assert to_multiset(job.read()) == to_multiset(rows)
    assert n_shuffles(writes["readings"][0]) == 1


def test_anchors_are_shuffled_once_per_boundary_without_join_to_totals(spark, example):
    schema = (
        "run_at timestamp_ntz, n_molino long, action_at timestamp_ntz, acted boolean"
    )
    anchors = frame(spark, [(TWO, 1, THREE, True)], schema)
    exposures = exposures_to_other_runs(anchors, anchors, example.settings)
    inline_nodes = [
        line
        for line in get_executed_plan(exposures).splitlines()
        if "Generate inline" in line
    ]
    assert {line.count("struct(") for line in inline_nodes} == {4}
    assert not re.search(
        r"Join \[ts#", get_executed_plan(overlapping_gain_cells(example, anchors))
    )


def test_streaming_pairing_shuffles_each_join_side_once(spark, example, store, writes):
    job = ValidReadingsJob(example, store)
    pairs = job.pair_up(
        job.prepare(
            example.using(readings=frame(spark, scan(1, ONE, 200) * 2, READINGS))
        )
    )
    # One shuffle for the throughput readings and one for the limits.
    assert n_shuffles(get_executed_plan(pairs)) == 2
    assert to_multiset(pairs) == to_multiset([(1, ONE, 200, 250)])
