"""Tests that table writes are atomic and never delete data files."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from millgain import SchemaError
from millgain.operators.merge import upsert
from millgain.schemas import READINGS, TEXT, TIME, build_schema
from millgain.sources import store as stores
from millgain.sources.deliveries import FileBatches
from millgain.sources.store import Store, Table, by_day
from tests.compare import to_multiset
from tests.plants import at, frame

ROWS = [(at("01:00"), "a", 1.0), (at("01:00", day=1), "b", None), (None, "c", 3.0)]


def get_readings_table(store: Store) -> Table:
    return store.table("readings", READINGS, by_day("ts"))


def reopen_table(table: Table) -> Table:
    return get_readings_table(Store(table.store.spark, table.store.path))


@pytest.fixture
def table(spark, store) -> Table:
    readings_table = get_readings_table(store)
    readings_table.append(frame(spark, ROWS, READINGS).select("value", "tag", "ts"))
    return readings_table


def test_new_table_is_empty(store):
    assert get_readings_table(store).read().schema == READINGS
    assert get_readings_table(store).read().isEmpty()


def test_append_resolves_columns_by_name_and_partitions_rows(table):
    assert reopen_table(table).partitions == ["2024-01-02", "2024-01-03", "none"]
    assert to_multiset(reopen_table(table).read()) == to_multiset(ROWS)
    assert to_multiset(table.read(["2024-01-03"])) == to_multiset(ROWS[1:2])


def test_append_rejects_column_type_mismatch(table):
    with pytest.raises(SchemaError):
        table.append(table.read().withColumn("value", F.lit("text")))


def test_replace_can_read_from_target_table(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.where(F.col("tag") == "a"))
    assert to_multiset(reopen_table(table).read()) == to_multiset(ROWS[:1])
    assert to_multiset(snapshot_df) == to_multiset(ROWS)


def test_replace_where_keeps_rows_when_predicate_is_null(table):
    table.replace_where(F.col("value") > 2, table.read(partitions=()))
    assert to_multiset(table.read()) == to_multiset(ROWS[:2])


def test_upsert_rewrites_only_affected_partitions(spark, table):
    upsert(table, frame(spark, [(at("01:00"), "a", 9.0)], READINGS), ["ts", "tag"])
    assert to_multiset(table.read()) == to_multiset(
        [(at("01:00"), "a", 9.0), *ROWS[1:]]
    )
    assert [Path(path).name for path in table.store.obsolete_folders()] == [
        "day=2024-01-02"
    ]


def test_upsert_skips_folders_without_matching_keys(spark, table):
    for value in (5.0, 6.0):
        upsert(
            table, frame(spark, [(at("02:00"), "a", value)], READINGS), ["ts", "tag"]
        )
    assert to_multiset(table.read()) == to_multiset([*ROWS, (at("02:00"), "a", 6.0)])
    assert to_multiset(
        spark.read.parquet(*table.store.obsolete_folders())
    ) == to_multiset([(at("02:00"), "a", 5.0)])


def test_failed_transaction_rolls_back_rows_and_markers(table):
    with pytest.raises(KeyboardInterrupt), table.store.publishing():
        table.append(table.read())
        table.store.claim("first")
        raise KeyboardInterrupt
    for handle in (table, reopen_table(table)):
        assert to_multiset(handle.read()) == to_multiset(ROWS)
        assert handle.store.marks == {}


def test_commit_from_stale_writer_is_rejected(table):
    stale_table = reopen_table(table)
    table.append(table.read())
    with pytest.raises(FileExistsError):
        stale_table.replace(stale_table.read().limit(1))
    assert to_multiset(reopen_table(table).read()) == to_multiset(ROWS * 2)


def test_compaction_preserves_rows_and_obsolete_folders(table):
    table.append(table.read())
    table.compact()
    assert to_multiset(table.read()) == to_multiset(ROWS * 2)
    assert len(table.read().inputFiles()) == 3
    assert [Path(path).is_dir() for path in table.store.obsolete_folders()] == [
        True
    ] * 6


def test_append_auto_compacts_to_bound_folders_per_partition(spark, table, monkeypatch):
    monkeypatch.setattr(stores, "FOLDERS_PER_LEVEL", 3)
    for _ in range(10):
        table.append(frame(spark, ROWS[:1], READINGS))
        assert len(table.store.paths("readings", ["2024-01-02"])) <= 4
    assert to_multiset(reopen_table(table).read()) == to_multiset(ROWS + ROWS[:1] * 10)


@pytest.mark.parametrize("manifest_has_columns", [True, False])
def test_schema_evolution_fills_missing_columns_with_null(
    spark, table, manifest_has_columns
):
    if not manifest_has_columns:
        del table.store._manifest["schemas"]
    new_schema = build_schema(ts=TIME, unit=TEXT, tag=TEXT)
    df = frame(spark, [(at("02:00"), "kW", "d")], new_schema)
    upsert(table.store.table("readings", new_schema, by_day("ts")), df, ["ts"])
    expected = [(ts, None, tag, value) for ts, tag, value in ROWS] + [
        (at("02:00"), "kW", "d", None)
    ]
    assert to_multiset(reopen_table(table).read()) == to_multiset(expected)
    with pytest.raises(SchemaError, match="stored as double"):
        table.store.table("readings", build_schema(value=TEXT), by_day("ts")).read()


def test_opening_table_with_different_partitioning_fails(table):
    with pytest.raises(SchemaError, match="not divided by"):
        table.store.table("readings", READINGS)


def test_file_batches_contain_each_row_exactly_once(example):
    batches = FileBatches(example.readings, 3)
    rows_by_batch = [batches.read(i).collect() for i in range(3)]
    assert all(rows_by_batch)
    assert [str(row) for batch in rows_by_batch for row in batch] == list(
        map(str, example.readings.collect())
    )
