"""Tests that retention deletes expired data while preserving current rows and files it does not own."""

from __future__ import annotations

import shutil
import time
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from millgain.jobs import retention
from millgain.jobs.landing import Landing
from millgain.jobs.retention import measure_storage_footprint, reclaim, reclaim_store
from millgain.schemas import READINGS
from millgain.sources import store as stores
from millgain.sources.folder import Folder
from millgain.sources.store import Store, Table, by_day
from millgain.streaming import job as jobs
from millgain.streaming.monitoring import SignalStatusJob
from tests.compare import assert_same_rows, to_multiset
from tests.plants import INF, NAN, to_arrow_table, at, frame

NOW, HOUR = timedelta(0), timedelta(hours=1)
FIRST_DAY_ROWS = [
    (at("01:00"), "a", -1.5),
    (at("01:00"), "a", -1.5),
    (at("02:00"), "b", NAN),
]
OTHER_DAYS_ROWS = [
    (at("01:00", day=-900), "a", INF),
    (at("01:00", day=1), None, None),
    (None, "c", 3.0),
]
CURRENT_READINGS = to_arrow_table(FIRST_DAY_ROWS + OTHER_DAYS_ROWS, READINGS)


def open_table(spark, path: str | Path, name: str = "readings") -> Table:
    return Store(spark, str(path)).table(name, READINGS, by_day("ts"))


def list_data_files(table: Table) -> set[Path]:
    return set(Path(table.store.path, table.name).rglob("part-*.parquet"))


def count_rows_on_disk(table: Table) -> int:
    return sum(pq.read_metadata(path).num_rows for path in list_data_files(table))


@pytest.fixture
def table(spark, store) -> Table:
    """Create a table with six current rows, one superseded row and a daily partition split across three folders."""
    readings_table = open_table(spark, store.path)
    readings_table.append(
        frame(spark, [(at("00:30"), "old", 9.0), *OTHER_DAYS_ROWS], READINGS)
    )
    readings_table.replace(frame(spark, FIRST_DAY_ROWS[:1], READINGS), ["2024-01-02"])
    for row in FIRST_DAY_ROWS[1:]:
        readings_table.append(frame(spark, [row], READINGS))
    return readings_table


@pytest.fixture
def wait(monkeypatch):
    """Return a function that advances time.time() by a given duration."""

    def advance_clock(duration: timedelta) -> None:
        clock = time.time
        monkeypatch.setattr(time, "time", lambda: clock() + duration.total_seconds())

    return advance_clock


def test_reclaim_keeps_only_current_rows_and_compacts_to_one_file_per_day(spark, table):
    with pytest.raises(OSError, match="power cut"), table.store.publishing():
        table.append(frame(spark, FIRST_DAY_ROWS, READINGS))
        staging_dir = Path(
            table.store.path,
            table.store.begin_write("readings", 0),
            "_temporary/0/_temporary/attempt_1",
        )
        staging_dir.mkdir(parents=True)
        pq.write_table(
            to_arrow_table(FIRST_DAY_ROWS[:1], READINGS), staging_dir / "part-0.parquet"
        )
        raise OSError("power cut")
    day = at("00:00").date()
    other_days = [
        (day - timedelta(900), 1, 0.0, 1),
        (day + timedelta(1), 1, 0.0, 1),
        (None, 1, 3.0, 1),
    ]
    assert to_multiset(measure_storage_footprint(table, "ts")) == to_multiset(
        [(day, 3, 3.0, 8), *other_days]
    )

    assert not reclaim(table, NOW).left
    assert to_multiset(measure_storage_footprint(table, "ts")) == to_multiset(
        [(day, 3, 3.0, 3), *other_days]
    )
    assert (
        count_rows_on_disk(table),
        len(list_data_files(table)),
        len(table.store.versions()),
    ) == (6, 4, 1)
    assert reclaim(table, NOW) == ([], [])
    assert_same_rows(open_table(spark, table.store.path).read(), CURRENT_READINGS)


def test_grace_period_starts_when_file_is_superseded(table, wait):
    wait(2 * HOUR)
    snapshot_df = table.read()
    reclaim(table, HOUR)
    assert count_rows_on_disk(table) == 6 + 3
    assert_same_rows(snapshot_df, CURRENT_READINGS)
    assert reclaim(table, 3 * HOUR) == ([], [])
    wait(HOUR)
    reclaim(table, HOUR)
    assert count_rows_on_disk(table) == 6


def test_reclaim_preserves_other_tables_and_unmanaged_files(spark, table):
    other_table = open_table(spark, table.store.path, "readings_2")
    for _ in range(2):
        other_table.replace(table.read())
    unmanaged = [
        Path(table.store.path, name)
        for name in ("notes.txt", "readings/export/a.csv", "manifests/notes.txt")
    ]
    for path in unmanaged:
        path.parent.mkdir(exist_ok=True)
        path.write_text("mine")
    reclaim(table, NOW)
    assert (count_rows_on_disk(table), count_rows_on_disk(other_table)) == (
        6,
        12,
    ) and all(path.exists() for path in unmanaged)
    reclaim_store(table.store, NOW)
    assert count_rows_on_disk(other_table) == 6


def test_in_progress_write_survives_reclaim_and_can_commit(spark, table):
    writer = open_table(spark, table.store.path)
    with writer.store.publishing():
        writer.append(frame(spark, FIRST_DAY_ROWS, READINGS))
        assert reclaim(table, NOW).removed
        with pytest.raises(RuntimeError, match="in the middle"):
            reclaim(writer, NOW)
    assert (
        open_table(spark, table.store.path).read().count()
        == count_rows_on_disk(table)
        == 9
    )


def test_orphan_files_from_another_run_are_reported_but_not_deleted(
    spark, table, tmp_path, wait
):
    with pytest.raises(OSError, match="power cut"), table.store.publishing():
        table.append(table.read())
        raise OSError("power cut")
    copied_table = open_table(
        spark, shutil.copytree(table.store.path, tmp_path / "copy")
    )
    files_before = list_data_files(copied_table)

    def reclaim_and_count_unreported_rows() -> int:
        reported = reclaim(copied_table, NOW).left
        assert files_before <= list_data_files(copied_table)
        unreported = [
            path
            for path in list_data_files(copied_table)
            if not any(map(path.is_relative_to, reported))
        ]
        return sum(pq.read_metadata(path).num_rows for path in unreported)

    assert reclaim_and_count_unreported_rows() == 6 + 6
    wait(retention.DEFAULT_GRACE_PERIOD + HOUR)
    assert reclaim_and_count_unreported_rows() == 6
    assert_same_rows(copied_table.read(), CURRENT_READINGS)


@pytest.mark.parametrize(
    ("step", "n_calls"), [("write_new_json", 0), ("remove_own", 0), ("remove_own", 2)]
)
def test_interrupted_reclaim_preserves_rows_and_completes_on_retry(
    spark, table, monkeypatch, step, n_calls
):
    original_method = getattr(Folder, step)
    allowed_calls = iter(range(n_calls))

    def fail_after_n_calls(*args):
        if next(allowed_calls, None) is None:
            raise OSError("power cut")
        return original_method(*args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Folder, step, fail_after_n_calls)
        reclaim(table, NOW)
    assert_same_rows(open_table(spark, table.store.path).read(), CURRENT_READINGS)
    reclaim(table, NOW)
    assert count_rows_on_disk(table) == table.read().count() == 6


def test_stale_writer_is_rejected_after_next_version_expires(spark, table):
    stale_writer = open_table(spark, table.store.path)
    table.append(table.read())
    reclaim(table, NOW)
    with pytest.raises(FileExistsError):
        stale_writer.append(frame(spark, FIRST_DAY_ROWS, READINGS))


def test_compaction_skips_large_folders(table, monkeypatch):
    monkeypatch.setattr(stores, "SMALL_FOLDER_BYTES", 1)
    paths_before = table.store.paths("readings")
    reclaim(table, NOW)
    assert table.store.paths("readings") == paths_before


def test_only_delivery_ids_outside_replay_window_are_pruned(
    spark, store, example, wait
):
    landing = Landing(store)
    readings_df = frame(spark, [(at("01:00"), "T1.FEED", 1.0)], READINGS)
    landing.load(readings_df, example.catalog, "january")
    wait(retention.REPLAY_WINDOW + HOUR)
    landing.load(readings_df, example.catalog, "february")
    reclaim(landing.readings, NOW)
    (manifest,) = Path(store.path, "manifests").glob("*.json")
    assert "february" in manifest.read_text() and "january" not in manifest.read_text()
    landing.load(readings_df, example.catalog, "february")
    assert landing.readings.read().count() == 2


def test_streaming_job_reclaims_superseded_batches(
    store, example, tmp_path, monkeypatch
):
    monkeypatch.setattr(jobs, "BATCHES_PER_RECLAIM", 3)
    example.readings.repartition(3).write.parquet(
        str(tmp_path / "inbox" / "input_tags.parquet")
    )
    job = SignalStatusJob(example, store)
    job.grace = NOW
    job.start_on_files(str(tmp_path / "inbox"), max_files=1).awaitTermination()
    (status_table,) = store.tables()
    assert count_rows_on_disk(status_table) == job.read().count() == 15
