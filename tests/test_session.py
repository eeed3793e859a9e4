"""Tests that a background task inherits the caller's Spark job properties and propagates its result or exception."""

from __future__ import annotations

import threading

import pytest
from pyspark.errors import AnalysisException

from millgain.session import meanwhile


def test_background_task_runs_concurrently_and_completes_on_context_exit(spark):
    context_entered = threading.Event()
    with meanwhile(
        spark, lambda: context_entered.wait(timeout=30) and spark.range(5).count()
    ) as future:
        context_entered.set()
    assert future.done() and future.result() == 5


def test_background_task_inherits_caller_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "refresh")
    with meanwhile(spark, lambda: sc.getLocalProperty("owner")) as future:
        sc.setLocalProperty("owner", None)
    assert future.result() == "refresh"


def test_background_task_exception_is_raised_on_result_access(spark):
    with meanwhile(spark, lambda: spark.range(1).select("absent")) as future:
        assert spark.range(1).count() == 1
    with pytest.raises(AnalysisException, match="absent"):
        future.result()
