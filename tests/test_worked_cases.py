"""Small edge-case tests for each query, with hand-computed expected rows.

The reference SQL validates the queries on bulk data. These cases verify the intended semantics of both.
"""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime, timedelta
from typing import NamedTuple

import pytest

from millgain.plans.report.runs import run_schedule
from millgain.queries import available_queries
from tests.compare import assert_same_rows
from tests.plants import (
    CATALOG,
    INF,
    MILLS,
    NAN,
    TICK,
    Tables,
    action_row,
    to_arrow_table,
    at,
    report_row,
    scan,
    worked_example,
    write_plant,
)

QUERIES = available_queries()
DAY, MONTH = date(2024, 1, 2), date(2024, 1, 1)
ONE, TWO = at("01:00"), at("02:00")
ONE_MILL = {"mills": MILLS[:1], "catalog": CATALOG[:1]}


class QueryCase(NamedTuple):
    """Input ``tables`` and a query's expected ``rows`` after filtering by ``where`` and selecting ``columns``."""

    tables: Tables
    rows: list[tuple]
    columns: str = "*"
    where: str = "true"


def minute(count: float) -> datetime:
    return at("00:00") + timedelta(minutes=count)


def slot(index: int) -> datetime:
    return minute(240 * index)


def signal(tag: str, values: dict[float, float]) -> list[tuple]:
    """Build a tag's reading rows from values keyed by minutes since midnight."""
    return [(minute(offset), tag, float(value)) for offset, value in values.items()]


def build_scan_rows(mill: int, values: dict[float, float]) -> list[tuple]:
    return [
        row
        for offset, value in values.items()
        for row in scan(mill, minute(offset), value)
    ]


def build_tables_with_gains(
    gains: dict[int, float], more_actions=(), more_readings=()
) -> Tables:
    """Build inputs giving mill 1 these gains by slot index, with a baseline of 200 and a run an hour into each slot."""
    runs = {index: 240 * index + 60 for index in gains}
    readings = [
        row
        for index, run in runs.items()
        for row in build_scan_rows(1, {run: 200, run + 20: 200 + gains[index]})
    ]
    return {
        "runs": [(minute(run),) for run in runs.values()] + [(slot(max(gains) + 1),)],
        "actions": [
            action_row(minute(run), minute(run + 10), 1) for run in runs.values()
        ]
        + list(more_actions),
        "readings": readings + list(more_readings),
    }


SIGNAL_CASES = {
    # An interval of exactly 60 minutes is not a gap, and a NaN reading does not end a gap.
    "signal_gaps": QueryCase(
        {"readings": signal("a", {0: 1, 60: 1, 90: NAN, 120.5: 1})},
        [("a", minute(60), minute(120.5), 60.5)],
    ),
    # Three equal readings spanning exactly an hour count as stuck; two readings, or a 59-minute span, do not.
    "stuck_signals": QueryCase(
        {
            "readings": signal(
                "T1.FEED",
                {0: 5, 30: 5, 40: NAN, 60: 5, 70: 6, 200: 6, 210: 7, 220: 7, 269: 7},
            )
        },
        [("T1.FEED", minute(0), minute(60), 3, 5.0)],
    ),
    "mill_stoppages": QueryCase(
        {
            "readings": signal(
                "T1.FEED",
                {50: 155, 65: -9999, 70: 156, 80: 0, 94: 0, 95: 200, 100: 0, 400: 0},
            )
        },
        [
            (1, minute(50), minute(65), minute(70), 2),
            (1, minute(100), minute(400), None, 2),
        ],
    ),
    # The reading at minute 2 has no low limit, so it does not interrupt the excursion.
    "limit_excursions": QueryCase(
        {
            "readings": signal(
                "T1.FEED", {0: 250, 1: 253, 2: 200, 3: 251, 4: 99, 5: 100}
            )
            + signal("T1.HI", dict.fromkeys(range(6), 250))
            + signal("T1.LO", dict.fromkeys((0, 1, 3, 4, 5), 100))
        },
        [
            ("T1.FEED", minute(1), minute(3), "above", 2, 3.0),
            ("T1.FEED", minute(4), minute(4), "below", 1, 1.0),
        ],
    ),
    "limit_history": QueryCase(
        {
            "readings": signal("T1.HI", {0: 7, 500: 7, 510: 8, 515: INF, 520: 7})
            + signal("T1.HI", {510: 7})
        },
        [
            ("T1.HI", minute(0), minute(510), 7.0, 2),
            ("T1.HI", minute(510), minute(520), 8.0, 1),
            ("T1.HI", minute(520), None, 7.0, 1),
        ],
    ),
    "carried_limits": QueryCase(
        {
            "readings": signal("T1.FEED", {0: 1, 5: 2, 9_000: 3})
            + signal("T1.HI", {5: 250, 6: NAN, 9_001: 9})
        },
        [
            (1, minute(0), 1.0, None, None),
            (1, minute(5), 2.0, minute(5), 250.0),
            (1, minute(9_000), 3.0, minute(5), 250.0),
        ],
    ),
    # A gap of four 15-minute buckets is interpolated; a gap of five is not.
    "throughput_grid": QueryCase(
        {"readings": signal("T1.FEED", {14: 100, 20: -1, 75: 150, 165: 0})},
        [
            (1, minute(start), tph, "measured")
            for start, tph in ((0, 100.0), (75, 150.0), (165, 0.0))
        ]
        + [
            (1, minute(15 * n), tph, "interpolated")
            for n, tph in enumerate((110.0, 120.0, 130.0, 140.0), 1)
        ]
        + [(1, minute(start), None, "missing") for start in (90, 105, 120, 135, 150)],
    ),
    # The first value is forward-filled for 30 minutes, 10 of them before the slot boundary; the last has zero duration.
    "shift_tonnage": QueryCase(
        {"readings": signal("T1.FEED", {230: 120, 300: 60, 310: 999})},
        [(1, slot(0), 1 / 6, 20.0), (1, slot(1), 1 / 2, 50.0)],
    ),
    # The limit of 200 applies from minute 1420. The negative reading is skipped, and the interval after 1470 is capped.
    "capacity_losses": QueryCase(
        {
            "readings": signal(
                "T1.FEED",
                {
                    1410: 60,
                    1425: 180,
                    1455: 155,
                    1460: -1,
                    1470: 160,
                    1560: 240,
                    1575: 0,
                },
            )
            + signal("T1.HI", {1420: 200})
        },
        [
            (1, DAY, "no_limit", 0.25, 15.0, None),
            (1, DAY, "near_limit", 0.25, 45.0, 5.0),
            (1, DAY + timedelta(days=1), "near_limit", 0.5, 105.0, 5.0),
            (1, DAY + timedelta(days=1), "stopped", 0.25, 38.75, 11.25),
            (1, DAY + timedelta(days=1), "headroom", 0.5, 80.0, 20.0),
        ],
    ),
    # The median is 200 and the MAD is 1, so 206 is exactly on the threshold. Mill 2 has a MAD of 0.
    "throughput_spikes": QueryCase(
        {
            "readings": build_scan_rows(1, {0: 193, 1: 199, 2: 200, 3: 201, 4: 206})
            + build_scan_rows(2, {0: 200, 1: 200, 2: 900})
        },
        [(1, minute(0), 193.0, 200.0, 1.0)],
    ),
    "mill_correlation": QueryCase(
        {
            "readings": build_scan_rows(1, {0: 200, 15: 210, 30: 220})
            + build_scan_rows(2, {15: 190, 30: 170, 45: 180})
        },
        [(1, 2, 15, 3, -0.5)],
    ),
    "stream_latest_values": QueryCase(
        {
            "readings": signal("a", {121: 1, 0: 9})
            + signal("b", {61: 2, 200: NAN})
            + signal("c", {60: 3})
        },
        [
            ("a", minute(121), 1.0, 2, False),
            ("b", minute(61), 2.0, 1, False),
            ("c", minute(60), 3.0, 1, True),
        ],
    ),
    # A reading on a 15-minute boundary belongs to the windows that end after it. 225 is 90% of the limit.
    "stream_trailing_baseline": QueryCase(
        {
            "readings": build_scan_rows(1, {0: 200, 14: 220, 15: 240})
            + build_scan_rows(1, {0: 200})
        },
        [(1, minute(15), 1, 210.0, 250.0, 2), (1, minute(75), 1, 240.0, 250.0, 1)]
        + [(1, minute(end), 2, 225.0, 250.0, 1) for end in (30, 45, 60)],
    ),
}

AUDIT_CASES = {
    "action_log_audit": QueryCase(
        {
            "runs": [(ONE,)],
            "actions": [
                (1, ONE, ONE, 1),
                (2, ONE + TICK, ONE, 14),
                (None, None, None, 1),
                *[(3, ONE, TWO, 1)] * 2,
            ],
        },
        [
            (2, defect)
            for defect in ("unknown_run", "unknown_mill", "applied_before_run")
        ]
        + [(None, defect) for defect in ("no_id", "no_run_time", "not_applied")]
        + [(3, "repeated_id")] * 2,
        "id, defect",
    ),
    # Other runs' actions fall on both outer window bounds, just past one bound, and at the same time as this action.
    "overlapping_actions": QueryCase(
        build_tables_with_gains(
            {0: 1},
            [
                action_row(minute(-run), minute(applied), 1)
                for run, applied in enumerate((0, 70, 130, 131))
            ],
        ),
        [(slot(0), 1, 1, 2, minute(0), minute(130))],
    ),
    "unscored_reasons": QueryCase(
        worked_example(),
        [
            (slot(0), *status)
            for status in enumerate(
                ("scored", "no_baseline", "no_response", "no_action"), 1
            )
        ]
        + [
            (slot(1), 1, "no_run"),
            (slot(2), 1, "not_implemented"),
            (slot(3), 1, "within_limits"),
        ],
        where="n_molino = 1 OR n_molino <= 4 AND hour(slot) = 0",
    ),
    "stored_report_audit": QueryCase(
        {
            "runs": [(slot(3) + TICK,)],
            "report": [report_row(slot(0), NAN), report_row(None)] * 2
            + [
                report_row(ONE),
                report_row(slot(2)),
                report_row(slot(2), None),
                report_row(slot(3)),
            ],
        },
        [
            (None, "no_slot", 2),
            (slot(0), "repeated", 2),
            (ONE, "off_grid", 1),
            (slot(1), "missing", 0),
            (slot(2), "conflicting", 2),
            (slot(3), "premature", 1),
        ],
    ),
    "reconcile_report": QueryCase(
        worked_example()
        | {
            "report": [
                report_row(
                    slot(0), caso1m1=20.0000005, caso2m9=-26.000002, caso2mun=30.0
                ),
                report_row(slot(1), NAN, caso1m2=0.0),
                report_row(slot(3), caso2m3=None),
                report_row(slot(9), 5.0),
            ]
        },
        [
            (slot(0), "caso2m9", "differs", -26.000002, -26.0),
            (slot(1), "caso1m2", "differs", 0.0, None),
            (slot(2), None, "missing", None, None),
            (slot(3), "caso2m3", "differs", None, 0.0),
        ],
    ),
    # The windows cross midnight, and both bounds are inclusive.
    "advice_follow_through": QueryCase(
        {
            "actions": [
                action_row(ONE, minute(-30), 1, advice=advice)
                for advice in (
                    "Subir alimentación: de 180 a 190 t/h",
                    "SUBIR ALIMENTACIÓN: de 180.0 a 190 t/h",
                    "bajar alimentación: de 180 a 100 t/h",
                    "agua: de 9 a 8 m³/h",
                    "nota: agua: de 9 a 7 m³/h",
                    "potencia: de 9 a 7",
                )
            ],
            "readings": signal(
                "T1.FEED", {-31: 999, -30: 170, 0: -5, 10: 180, 30: 190, 31: 0}
            ),
        },
        [
            (1, minute(-30), "T1.FEED", 180.0, 190.0, 3, 180.0, minute(30)),
            (1, minute(-30), "T1.FEED", 180.0, 100.0, 3, 180.0, None),
            (1, minute(-30), "T1.WATER", 9.0, 8.0, 0, None, None),
        ],
    ),
}

SUMMARY_CASES = {
    # A gain stays in the rolling 7-day window for 42 slots. February begins at slot 180.
    "cumulative_gain": QueryCase(
        build_tables_with_gains({0: 5, 41: -2, 180: 1}) | ONE_MILL,
        [
            (slot(41), 1, -2.0, 3.0, 3.0, 3.0),
            (slot(42), 1, None, 3.0, 3.0, -2.0),
            (slot(180), 1, 1.0, 4.0, 1.0, 1.0),
        ],
        where=f"string(slot) IN ('{slot(41)}', '{slot(42)}', '{slot(180)}')",
    ),
    "gain_rollup": QueryCase(
        build_tables_with_gains({0: 1, 5: -2, 6: 4}),
        [
            ("day", DAY, 2, -1.0, -0.5, 4.5**0.5),
            ("day", date(2024, 1, 3), 1, 4.0, 4.0, None),
            ("month", MONTH, 3, 3.0, 1.0, 3.0),
            ("all", None, 3, 3.0, 1.0, 3.0),
        ]
        * 4,
        "grain, period_start, n_scored, total_gain, mean_gain, sd_gain",
    ),
    # Slots 0 and 1 tie after rounding, and the earlier slot comes first in both rankings.
    "extreme_gains": QueryCase(
        build_tables_with_gains({0: 1, 1: 1.0000001, 2: -3}),
        [("best", rank, slot(index)) for rank, index in enumerate((0, 1, 2), 1)]
        + [("worst", rank, slot(index)) for rank, index in enumerate((2, 0, 1), 1)],
        "side, place, slot",
    ),
    "gain_by_advice": QueryCase(
        build_tables_with_gains(
            {0: 9},
            [
                action_row(ONE, minute(n), 1, advice=text)
                for n, text in ((70, " AÑADIR : x"), (70, "añadir"), (71, "b"))
            ],
        ),
        [("añadir", 2, 1, 1, 4.5), ("unknown", 2, 1, 1, 4.5)],
    ),
    "adoption_by_shift": QueryCase(
        {
            **ONE_MILL,
            "runs": [(ONE,), (ONE,), (TWO,), (slot(1) - TICK,), (slot(1),)],
            "actions": [
                action_row(ONE, TWO, 1, None),
                action_row(TWO, None, 1),
                action_row(minute(5), TWO, 1),
            ],
        },
        [(MONTH, 0, 1, 3, 2, 1, 1 / 3), (MONTH, 4, 1, 1, 0, 0, 0.0)],
    ),
    "action_delays": QueryCase(
        {
            "actions": [
                action_row(minute(n), minute(n + delay), 1)
                for n, delay in ((0, -10), (0, 5), (1, 60), (2, 70))
            ]
        },
        [(1, MONTH, 3, 1, 40.0, 60.0, 68.0)],
    ),
    "stream_slot_runs": QueryCase(
        {
            "runs": [(slot(2),), (TWO,), (ONE,), (ONE,)],
            "actions": [
                action_row(ONE, None, 99, True),
                action_row(TWO + TICK, TWO, 1),
            ],
        },
        [(slot(0), 2, 1, ONE), (slot(2), 1, 0, None)],
    ),
    # 200 t/h is forward-filled for 20 minutes, and a 6 t/h gain is observed for the remaining 50 minutes of the clock hour.
    "gain_share": QueryCase(
        build_tables_with_gains({0: 6}), [(1, MONTH, 200 / 3, 1, 6.0, 5.0, 0.075)]
    ),
    "action_energy": QueryCase(
        build_tables_with_gains(
            {0: 50}, more_readings=signal("T1.POWER", {60: 2_000, 80: 2_000, 81: 1})
        ),
        [(slot(0), 1, 10.0, 8.0, 0.8)],
    ),
}

EFFECT_CASES = {
    # Mill 9's second block overlaps the window only at the window's inclusive end.
    "observed_time_gain": QueryCase(
        worked_example(),
        [
            (slot(0), 1, 20.0, 1.0, 10.0),
            (slot(0), 9, -26.0, 1.0, -20.0),
            (slot(0), 13, 30.0, 5 / 6, 25.0),
        ],
    ),
    # The first baseline reading uses the latest limit, forward-filled from three days earlier.
    "cleaned_gain": QueryCase(
        build_tables_with_gains(
            {0: 10},
            more_readings=signal("T1.FEED", {5: 180})
            + signal("T1.HI", {-4_300: 999, -4_299: 150}),
        ),
        [(slot(0), 1, 2, 10.0, 1, 20.0)],
    ),
    # Both runs are in the open slot, and the second run's baseline includes the first run's response.
    "every_run_gain": QueryCase(
        {
            "runs": [(ONE,), (minute(80),)],
            "actions": [
                action_row(ONE, minute(70), 1),
                action_row(minute(80), minute(135), 1),
            ],
            "readings": build_scan_rows(1, {60: 200, 80: 210, 135: 230}),
        },
        [
            (ONE, 1, minute(70), 200.0, 250.0, 2, 10.0),
            (minute(80), 1, minute(135), 205.0, 250.0, 2, 25.0),
        ],
    ),
    "gain_parameter_sweep": QueryCase(
        build_tables_with_gains({0: 12}, more_readings=build_scan_rows(1, {0: 188})),
        [
            (30, 50, 10.0),
            (60, 50, 15.0),
            (120, 50, 15.0),
            (30, 120, 24.0),
            (60, 120, 36.0),
            (120, 120, 36.0),
        ],
        "baseline_minutes, block_minutes, total_gain",
        "block_minutes IN (50, 120)",
    ),
    "response_curve": QueryCase(
        build_tables_with_gains(
            {0: 7},
            more_readings=build_scan_rows(1, {9: 200, 10: 200, 309: 203, 310: 999}),
        ),
        [(-60, 0.0), (-10, 0.0), (10, 7.0), (230, 3.0)],
        "offset_minutes, mean_lift",
    ),
    "placebo_gain": QueryCase(
        build_tables_with_gains({0: 1, 6: 3, 12: 9}), [(1, 2, 6.0, 2.0, 4.0, 2.0)]
    ),
    "control_adjusted_gain": QueryCase(
        build_tables_with_gains(
            {0: 40, 1: 20},
            more_readings=build_scan_rows(2, {0: 160, 130: 176})
            + build_scan_rows(3, {60: 200, 131: 900}),
        ),
        [(slot(0), 1, 1.2, 1, 1.1, 20.0), (slot(1), 1, 1.1, 0, None, None)],
    ),
    # Mill 2 has an action in the last slot and none in the other two, whose baselines tie for nearest match.
    "matched_control_gain": QueryCase(
        build_tables_with_gains(
            {0: 0, 1: 0, 2: 0},
            [action_row(minute(540), minute(541), 2)],
            build_scan_rows(
                2, {60: 190, 180: 193, 300: 210, 301: 219, 540: 200, 600: 208}
            ),
        ),
        [(slot(2), 2, 200.0, 8.0, slot(0), 190.0, 3.0, 5.0)],
        where="n_molino = 2",
    ),
}

STAGE_CASES = {
    "aligned_limits": QueryCase(
        {
            "readings": scan(1, ONE, NAN, None, n_low=2)
            + scan(1, TWO, 9, n_low=3)
            + [(TWO, "T1.HI", None)]
        },
        [("T1.FEED", ONE, 1, NAN, 100.0, None)] * 2
        + [
            ("T1.FEED", TWO, 1, 9.0, 100.0, 250.0),
            ("T1.FEED", TWO, 1, 9.0, 100.0, None),
        ]
        * 3,
    ),
    "mask_low_readings": QueryCase(
        {"readings": signal("T8.FEED", {0: 156}) + signal("T9.FEED", {0: 160, 1: NAN})},
        [(8, 156.0), (9, None), (9, None)],
        "n_molino, value",
    ),
    "slot_calendar": QueryCase(
        worked_example(),
        [
            (slot(0), slot(1), TWO),
            (slot(1), slot(2), None),
            (slot(2), slot(3), None),
            (slot(3), slot(4), at("12:10")),
        ],
    ),
    "slot_actions": QueryCase(
        worked_example(), [(mill,) for mill in (1, 1, 2, 3, 9, 13, 14)], "n_molino"
    ),
    "first_actions": QueryCase(
        worked_example(),
        [(slot(0), 1, "M1", "T1.FEED", TWO, at("02:30"))],
        where="n_molino IN (1, 14)",
    ),
    "lookback_join": QueryCase(
        worked_example(),
        [(160.0,), (170.0,), (180.0,), (190.0,)],
        "value",
        "n_molino = 1",
    ),
    "lookahead_join": QueryCase(
        worked_example(), [(190.0,), (200.0,), (185.0,)], "value", "n_molino = 1"
    ),
}

CASES = SIGNAL_CASES | AUDIT_CASES | SUMMARY_CASES | EFFECT_CASES | STAGE_CASES


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory) -> dict[str, Future]:
    """Map each selected query to a future of its actual and expected rows.

    Queries this small spend most of their time waiting, so they run concurrently.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    folders = {
        name: write_plant(tmp_path_factory.mktemp(name), CASES[name].tables)
        for name in names
    }

    def run_case(name: str) -> tuple:
        case = CASES[name]
        result = (
            QUERIES[name](spark, folders[name])
            .where(case.where)
            .select(case.columns.split(", "))
        )
        return result.toArrow(), to_arrow_table(case.rows, result.schema.toNullable())

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_case, name) for name in names}


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(outcomes, name):
    assert_same_rows(*outcomes[name].result())


def test_run_schedule_is_sorted_by_run_time(spark, folder_of):
    runs = [(minute(37 * i % 100),) for i in range(100)]
    assert [
        row.run_at for row in run_schedule(spark, folder_of(runs=runs)).collect()
    ] == list(map(minute, range(100)))
