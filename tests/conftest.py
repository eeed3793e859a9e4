"""Shared fixtures for the Spark session and test plants."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from millgain import Plant
from millgain.session import build_session
from millgain.sources.store import Store
from tests import plants

# The tests run thousands of tiny Spark jobs, which perform best with a small, stable heap.
JVM_OPTIONS = "-XX:+UseParallelGC -Xms1g -Xmn400m -XX:MetaspaceSize=400m -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark():
    """Create a session whose time zone enters DST within the test data, which must not affect results."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/Madrid",
            "spark.sql.maxMetadataStringLength": "5000",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample plants ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample plants")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return plants.write_plant(
        tmp_path_factory.mktemp("awkward"), plants.generate_edge_case_plant(seed=1)
    )


@pytest.fixture(scope="session")
def example_dir(tmp_path_factory) -> str:
    return plants.write_plant(
        tmp_path_factory.mktemp("example"), plants.worked_example()
    )


@pytest.fixture(scope="session")
def example(spark, example_dir) -> Plant:
    return Plant.from_folder(spark, example_dir)


@pytest.fixture(scope="session")
def broken_example(example) -> Plant:
    """Return the worked example with readings that raise an error when a task evaluates them."""
    failing_value = F.when(
        F.col("value") > 0, F.raise_error(F.lit("unreadable"))
    ).otherwise(F.col("value"))
    return example.using(readings=example.readings.withColumn("value", failing_value))


@pytest.fixture
def folder_of(tmp_path_factory):
    """Return a factory that writes a plant's data directory from lists of rows keyed by role."""
    return lambda **tables: plants.write_plant(tmp_path_factory.mktemp("plant"), tables)


@pytest.fixture
def plant_of(spark, folder_of):
    """Return a factory that builds a plant from lists of rows keyed by role."""
    return lambda settings=None, **tables: Plant.from_folder(
        spark, folder_of(**tables), settings
    )


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
