"""Tests for the physical plan properties that determine query scalability."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from millgain import Plant
from millgain.functions.clock import moment
from millgain.operators.pairs import (
    distinct_valid_readings,
    distinct_valid_values,
    pair_candidates,
)
from millgain.operators.readings import valid_readings
from millgain.operators.totals import weighted_values
from millgain.plans.effects.variants import score_cleaned, sweep
from millgain.plans.report.gains import window_readings
from millgain.plans.signals.throughput import smoothed_throughput, with_carried_limit
from millgain.schemas import READINGS
from millgain.session import temporary_conf
from millgain.sources.store import Store
from millgain.sources.workspace import materialize
from millgain.streaming.pairing import ValidReadingsJob
from tests.compare import to_multiset
from tests.plants import at, frame, scan


def get_final_adaptive_plan(df) -> str:
    """Execute the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def scans_of_readings(plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "input_tags" in line
    ]


@pytest.mark.parametrize("build", [sweep])
def test_readings_are_scanned_once_with_tag_and_time_filters_pushed_down(
    example, build
):
    plan = get_final_adaptive_plan(build(example))
    (readings_scan,) = scans_of_readings(plan)
    pushed_filters = readings_scan.split("PushedFilters")[1]
    assert all(
        predicate in pushed_filters
        for predicate in ("In(tag", "GreaterThanOrEqual(ts", "LessThanOrEqual(ts")
    )
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|SortMergeJoin|SinglePartition", plan
    )


@pytest.mark.parametrize("build", [with_carried_limit, smoothed_throughput])
def test_chunk_boundary_handling_reuses_shuffle_exchange(spark, awkward_dir, build):
    plan = get_final_adaptive_plan(build(Plant.from_folder(spark, awkward_dir)))
    assert re.search("ReusedExchange .*hashpartitioning", plan)


N_VALUES = 40_000


def with_skewed_timestamp(plant: Plant, tag: str) -> Plant:
    """Return the plant with N_VALUES distinct readings added for one tag at a single timestamp."""
    skewed_df = plant.spark.range(0, N_VALUES, numPartitions=8).select(
        moment(at("01:00")).alias("ts"),
        F.lit(tag).alias("tag"),
        (F.sqrt("id") + 1_000).alias("value"),
    )
    return plant.using(readings=materialize(plant.readings.union(skewed_df)))


def live_pairs(plant: Plant):
    return ValidReadingsJob(plant, Store.scratch(plant.spark, "pairs")).pair_up(
        pair_candidates(plant)
    )


@pytest.mark.parametrize(
    ("operator", "tag"),
    [
        (valid_readings, "T1.FEED"),
        (valid_readings, "T1.HI"),
        (valid_readings, "T1.LO"),
        (distinct_valid_readings, "T1.FEED"),
        (distinct_valid_values, "T1.FEED"),
        (weighted_values, "T1.FEED"),
        (live_pairs, "T1.FEED"),
    ],
)
def test_skewed_timestamp_is_distributed_across_partitions_without_aqe(
    spark, example, operator, tag
):
    original_rows = to_multiset(operator(example))
    with temporary_conf(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        rows = (
            operator(with_skewed_timestamp(example, tag))
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert max(Counter(row.task for row in rows).values()) < N_VALUES / 3
    assert len(
        rows
    ) == original_rows.total() + N_VALUES and original_rows <= to_multiset(
        row[:-1] for row in rows
    )


@pytest.fixture
def plans_run(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every checkpointed DataFrame."""
    plans, df_class = [], type(spark.range(0))
    checkpoint = df_class.checkpoint

    def checkpoint_spy(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpoint(df, *args)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    return plans


def is_sampling_plan(plan: str) -> bool:
    """Return whether the plan reads only the ts and tag columns and shuffles only a sample of the rows."""
    return bool(
        re.search(
            r"Sample 0.0, 0.015625,.*ReadSchema: struct<ts:timestamp_ntz,tag:string>",
            plan,
            re.DOTALL,
        )
    )


def test_limit_alignment_uses_one_scan_and_one_shuffle_after_sampling(
    spark, example, awkward_dir, plans_run
):
    for plant in (example, Plant.from_folder(spark, awkward_dir)):
        plans_run.clear()
        plan = get_final_adaptive_plan(valid_readings(plant))
        assert (
            len(scans_of_readings(plan)) == plan.count("Exchange hashpartitioning") == 1
        )
        (sampling_plan,) = filter(scans_of_readings, plans_run)
        assert is_sampling_plan(sampling_plan)


def test_alignment_shuffles_only_four_columns_of_filtered_rows(example):
    shuffle_subplan = get_final_adaptive_plan(valid_readings(example)).split(
        "Exchange hashpartitioning"
    )[1]
    assert re.findall(r"(\w+)#", shuffle_subplan.splitlines()[1]) == [
        "ts",
        "entry",
        "role",
        "value",
    ]
    assert re.search(r"value#\d+ > threshold", shuffle_subplan)


@pytest.mark.parametrize(
    "operator", [valid_readings, distinct_valid_readings, distinct_valid_values]
)
def test_only_rows_at_skewed_timestamps_are_checkpointed(
    spark, samples, monkeypatch, operator
):
    plant = Plant.from_folder(spark, str(samples / "sf0.01"))
    checkpointed_dfs = []
    df_class = type(spark.range(0))
    skewed_plant = with_skewed_timestamp(plant, next(iter(plant.mills)).tag)
    checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        checkpointed_dfs.append(checkpoint(df))
        return checkpointed_dfs[-1]

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    for input_plant, n_skewed_rows in ((plant, 0), (skewed_plant, N_VALUES)):
        checkpointed_dfs.clear()
        assert operator(input_plant).count() > 10_000
        assert (
            sum(df.count() for df in checkpointed_dfs)
            <= n_skewed_rows + plant.catalog.count()
        )


def test_window_filter_is_applied_before_first_shuffle(example, plans_run):
    plan = get_final_adaptive_plan(window_readings(example, "baseline"))
    (sampling_plan,) = filter(scans_of_readings, plans_run)
    (readings_scan,) = scans_of_readings(plan)
    above_scan = plan[: plan.index(readings_scan)]
    assert above_scan.rindex("Exchange hashpartitioning") < above_scan.index(
        "LeftSemi"
    ) and is_sampling_plan(sampling_plan)
    assert all(
        "GreaterThanOrEqual(ts" in line
        for line in (readings_scan, *scans_of_readings(sampling_plan))
    )


def test_limits_outside_windows_are_aggregated_hourly_before_shuffle(
    example, plans_run
):
    plans_run.append(get_final_adaptive_plan(score_cleaned(example)))
    stages = [
        stage for plan in plans_run for stage in plan.split("Exchange hashpartitioning")
    ]
    scan_stages = [
        stage[: stage.index("input_tags")]
        for stage in stages
        if scans_of_readings(stage)
    ]
    assert len(scan_stages) == 3 == len(scans_of_readings("\n".join(plans_run)))
    hourly_agg_pattern = r"key=\[n_molino#\w+, _groupingexpression#\d+\].*partial_max"
    assert all(
        "LeftSemi" in stage or re.search(hourly_agg_pattern, stage)
        for stage in scan_stages
    )
