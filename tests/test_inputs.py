"""Tests that invalid settings, tables and registries are rejected before processing starts."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from zipimport import zipimporter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import SparkFiles

from millgain import MillRegistry, Plant, SchemaError, Settings, schemas
from millgain.functions.clock import parse_clock_time
from millgain.operators.readings import valid_readings
from millgain.queries import available_queries
from millgain.sources.plant import table_path
from millgain.sources.registry import MillTable
from millgain.sources.shipping import ship_library
from millgain.sources.workspace import shared_folder
from tests.plants import MEASURES, at, frame, worked_example


@pytest.mark.parametrize(
    "values",
    [
        {"block_minutes": 0},
        {"block_minutes": 1.5},
        {"baseline_minutes": -60},
        {"slot_minutes": 100},
        {"case_ratio": float("nan")},
        {"thresholds": ()},
    ],
)
def test_rejects_invalid_settings(values):
    with pytest.raises(ValueError, match=next(iter(values))):
        Settings(**values)


@pytest.mark.parametrize(
    "text", ["yesterday", "", "2024-13-01", "2024-01-02 04:00+01:00", 5]
)
def test_rejects_invalid_timestamps(text):
    with pytest.raises(ValueError):
        parse_clock_time(text)


@pytest.mark.parametrize("mills", [[(1, "A", "a"), (1, "B", "b")], [(1, "A", None)]])
def test_rejects_invalid_registries(spark, mills):
    with pytest.raises(ValueError):
        MillRegistry(mills)
    with pytest.raises(ValueError):
        MillTable(frame(spark, mills, schemas.MILLS))


def test_only_wide_report_requires_unique_labels():
    with pytest.raises(ValueError, match="unique mill labels"):
        list(MillRegistry([(1, "A", "a"), (2, "a", "b")]).measures)


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ({"ts": [datetime.min], "tag": ["a"]}, "value is missing"),
        ({"ts": [datetime.min], "tag": ["a"], "value": ["1"]}, "value is string"),
        (
            {
                "ts": pa.array([0], pa.timestamp("us", "UTC")),
                "tag": ["a"],
                "value": [1.0],
            },
            "ts is",
        ),
    ],
)
def test_missing_or_mistyped_columns_raise_schema_error(
    spark, tmp_path, columns, complaint
):
    pq.write_table(pa.table(columns), table_path(tmp_path, "input_tags"))
    with pytest.raises(SchemaError, match=complaint):
        Plant.from_folder(spark, str(tmp_path)).readings.count()


def test_columns_resolve_by_name_and_extra_columns_are_ignored(spark, tmp_path):
    input_table = pa.table(
        {"VALUE": [1.0], "quality": [3], "Tag": ["a"], "ts": [at("01:00")]}
    )
    pq.write_table(input_table, table_path(tmp_path, "input_tags"))
    assert Plant.from_folder(spark, str(tmp_path)).readings.collect() == [
        (at("01:00"), "a", 1.0)
    ]


def test_tags_with_special_characters_match_exactly(plant_of):
    tags = [
        "it's",
        "back\\slash",
        "${spark.app.name}",
        "caf\u00e9",
        "cafe\u0301",
        "",
        " ",
        "a" * 2_000,
    ]
    plant = plant_of(
        mills=[(number, f"M{number}", tag) for number, tag in enumerate(tags)],
        catalog=[(tag, None, "limit", 1) for tag in tags],
        readings=[
            (at("01:00"), tag, 200.0 + n)
            for n, tag in enumerate([*tags, "limit", "IT'S", None])
        ],
    )
    expected = [(number, at("01:00"), 200 + number, 208) for number in range(len(tags))]
    assert sorted(valid_readings(plant).collect()) == expected


def stub_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    """Return a SparkSession stub with a YARN master."""
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_shared_checkpoint_dir():
    assert (
        shared_folder(stub_cluster_session({"spark.checkpoint.dir": "hdfs:/shared/"}))
        == "hdfs:/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(stub_cluster_session({}))


def test_archive_shipped_to_executors_contains_library(spark):
    ship_library(spark)
    archive = zipimporter(
        str(next(Path(SparkFiles.getRootDirectory()).glob("library-*.zip")))
    )
    assert archive.is_package("millgain") and archive.find_spec("tests") is None
