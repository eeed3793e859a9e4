"""Tests that streaming jobs update stored results for late-arriving data and recover from failed batches.

``test_definitions`` checks that the final tables are correct regardless of arrival order.
"""

from __future__ import annotations

import uuid
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from millgain.sources.plant import INPUTS, table_path
from millgain.sources.store import Store
from millgain.streaming.landing import LandingJob
from millgain.streaming.monitoring import StoppageAlertJob, SignalStatusJob
from millgain.streaming.pairing import ValidReadingsJob
from millgain.streaming.report import GainReportJob, SlotRunsJob
from tests.compare import to_multiset
from tests.plants import action_row, to_arrow_table, at, frame, report_row, scan


@pytest.fixture
def deliver(spark, example, tmp_path):
    """Provide a helper that writes input files, runs a new job instance to completion and returns its output."""

    def run_job(job_type, **rows_by_role):
        for role in job_type.feeds:
            name, schema = INPUTS[role]
            folder = Path(table_path(tmp_path, name))
            folder.mkdir(exist_ok=True)
            if role in rows_by_role:
                pq.write_table(
                    to_arrow_table(rows_by_role[role], schema),
                    folder / uuid.uuid4().hex,
                )
        job = job_type(example, Store(spark, str(tmp_path / "store")))
        job.start_on_files(str(tmp_path)).awaitTermination()
        return to_multiset(job.read())

    return run_job


def test_report_closes_updates_and_backfills_slots(deliver):
    run, later_run = at("02:00"), at("02:40")
    readings = (
        scan(1, at("01:30"), 200)
        + scan(1, at("02:30"), 210)
        + scan(1, at("02:50"), 230, None)
    )
    assert not deliver(
        GainReportJob,
        runs=[(run,)],
        actions=[action_row(run, run, 1)],
        readings=readings,
    )

    with_closed_slot = deliver(
        GainReportJob,
        runs=[(at("04:00"),)],
        actions=[action_row(later_run, later_run, 1)],
    )
    assert with_closed_slot == to_multiset([report_row(at("00:00"), caso2m1=10.0)])

    with_late_limit = deliver(GainReportJob, readings=[(at("02:50"), "T1.HI", 250.0)])
    assert with_late_limit == to_multiset([report_row(at("00:00"), caso2m1=20.0)])

    readings = scan(1, at("02:35"), 260)
    with_late_runs = deliver(
        GainReportJob, runs=[(later_run,), (at("23:00", day=-1),)], readings=readings
    )
    assert with_late_runs == to_multiset(
        [report_row(at("20:00", day=-1), None), report_row(at("00:00"), caso1m1=-5.0)]
    )


def test_readings_join_limits_across_batches_without_duplicates(deliver):
    feed, limit = scan(1, at("01:00"), 200, n_low=0)
    recent_rows = scan(2, at("09:00", day=30), 190)
    assert len(deliver(ValidReadingsJob, readings=[limit, *recent_rows])) == 1
    assert deliver(
        ValidReadingsJob, readings=[feed, feed, *recent_rows]
    ) == to_multiset([(1, at("01:00"), 200, 250), (2, at("09:00", day=30), 190, 250)])


def test_late_reading_merges_session_windows_across_midnight(deliver):
    times = [at("23:20"), at("23:30"), at("23:40")] + [
        at(f"00:{m}", day=1) for m in (20, 30, 40)
    ]
    assert (
        len(deliver(StoppageAlertJob, readings=[(ts, "T1.FEED", 9.0) for ts in times]))
        == 2
    )
    merged = deliver(StoppageAlertJob, readings=[(at("00:00", day=1), "T1.FEED", 0.0)])
    assert merged == to_multiset([(1, times[0], times[-1], 7, 0.0)])


def test_late_reading_extends_multi_day_session_window(deliver):
    times = [at("12:00") + timedelta(minutes=20 * i) for i in range(4 * 72)]
    other_session = [(at(f"06:{minute}"), "T1.FEED", 5.0) for minute in (10, 20, 30)]
    deliver(
        StoppageAlertJob,
        readings=[(ts, "T1.FEED", 9.0) for ts in times[:-1]] + other_session,
    )
    extended = deliver(StoppageAlertJob, readings=[(times[-1], "T1.FEED", 1.0)])
    assert extended == to_multiset(
        [
            (1, times[0], times[-1], len(times), 1.0),
            (1, at("06:10"), at("06:30"), 3, 5.0),
        ]
    )


def generate_daily_history(days: range) -> dict[str, list[tuple]]:
    """Generate the same inputs for each day: one run per slot, with an action, its readings and a stoppage."""
    runs = [at(f"{hour:02d}:30", day) for day in days for hour in range(1, 24, 4)]
    readings = [
        row
        for run in runs
        for row in scan(1, run, 200) + scan(1, run + timedelta(minutes=20), 210)
    ]
    stoppages = [
        (run + timedelta(minutes=i), "T2.FEED", 0.0) for run in runs for i in range(3)
    ]
    actions = [action_row(run, run + timedelta(minutes=5), 1) for run in runs]
    return {
        "runs": [(run,) for run in runs],
        "actions": actions,
        "readings": readings + stoppages,
    }


@pytest.mark.parametrize(
    ("job_type", "role", "row"),
    [
        (StoppageAlertJob, "readings", (at("09:40", day=1), "T2.FEED", 0.0)),
        (SlotRunsJob, "runs", (at("09:40", day=1),)),
        (GainReportJob, "readings", (at("09:50", day=1), "T1.FEED", 230.0)),
    ],
)
def test_write_amplification_does_not_grow_with_history(
    deliver, tmp_path, job_type, role, row
):
    def count_rows_on_disk() -> int:
        return sum(
            pq.read_metadata(path).num_rows
            for path in (tmp_path / "store").rglob("part-*.parquet")
        )

    rows_written = []
    for days in (range(3), range(3, 60)):
        deliver(job_type, **generate_daily_history(days))
        count_before = count_rows_on_disk()
        deliver(job_type, **{role: [row]})
        rows_written.append(count_rows_on_disk() - count_before)
    assert 1 < rows_written[1] == rows_written[0] < 60


@pytest.mark.parametrize("step", ["absorb", "process"])
@pytest.mark.parametrize(
    ("job_type", "expected"),
    [
        (SignalStatusJob, [("a", at("02:00"), 2.0, 3, False)]),
        (LandingJob, [(at("01:00"), "a", 1.0), (at("02:00"), "a", 2.0)]),
    ],
)
def test_batch_failing_before_or_after_commit_is_applied_exactly_once(
    spark, deliver, example, tmp_path, job_type, expected, step
):
    def run_step_then_fail(job, *args):
        getattr(job_type, step)(job, *args)
        raise OSError("power cut")

    first_batch = [(at("02:00"), "a", 2.0)] * 2 + [(None, "a", 1.0)]
    with pytest.raises(StreamingQueryException, match="power cut"):
        deliver(
            type("Crashing", (job_type,), {step: run_step_then_fail}),
            readings=first_batch,
        )
    assert deliver(job_type, readings=[(at("01:00"), "a", 1.0)]) == to_multiset(
        expected
    )
    quarantine = LandingJob(
        example, Store(spark, str(tmp_path / "store"))
    ).landing.quarantine
    assert quarantine.read().count() == (job_type is LandingJob)
