"""Small plant datasets for tests. All rows are synthetic, including the malformed ones."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millgain import MillRegistry
from millgain.schemas import report_schema
from millgain.sources.plant import INPUTS, STORED_REPORT, table_path

Tables = dict[str, list[tuple]]

NAN, INF = math.nan, math.inf
TICK = timedelta(microseconds=1)
MILLS = [(n, "MUN" if n == 13 else f"M{n}", f"T{n}.FEED") for n in range(1, 14)]
CATALOG = [(f"T{n}.FEED", f"T{n}.LO", f"T{n}.HI", n) for n in range(1, 14)]
MEASURES = [measure.name for measure in MillRegistry(MILLS).measures]
TABLES = {**INPUTS, "report": (STORED_REPORT, report_schema(MEASURES))}


def at(time_str: str, day: int = 0) -> datetime:
    """Return the timestamp for a time of day on 2024-01-02, offset by `day` days."""
    return datetime.fromisoformat(f"2024-01-02 {time_str}") + timedelta(days=day)


def to_arrow_table(rows: list[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def frame(
    spark: SparkSession, rows: list[tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def write_plant(data_dir: Path, tables: Tables) -> str:
    """Write the plant tables as Parquet and return the directory path.

    Omitted tables are written empty, except the mill registry and catalog, which have defaults.
    """
    tables = {"mills": MILLS, "catalog": CATALOG, **tables}
    for table_key, (name, schema) in TABLES.items():
        pq.write_table(
            to_arrow_table(tables.get(table_key, []), schema),
            table_path(data_dir, name),
        )
    return str(data_dir)


def scan(
    mill: int,
    ts: datetime,
    value: float,
    high_limit: float | None = 250,
    n_low: int = 1,
) -> list[tuple]:
    """Build the readings for one mill scan: throughput, an optional high limit and `n_low` low limits."""
    limits = [(ts, f"T{mill}.HI", high_limit)] * (high_limit is not None) + [
        (ts, f"T{mill}.LO", 100)
    ] * n_low
    return [(ts, f"T{mill}.FEED", value), *limits]


def action_row(
    run_at: datetime,
    applied_at: datetime | None,
    mill: int,
    within_limits=False,
    advice=None,
) -> tuple:
    return (None, run_at, applied_at, mill, within_limits, None, advice)


def report_row(
    slot: datetime | None, default: float | None = 0.0, **measures: float
) -> tuple:
    return (slot, *[measures.get(name, default) for name in MEASURES])


def worked_example() -> Tables:
    """Return one day of data with hand-calculated gains: 20 for mill 1, -26 for mill 9, 30 for mill 13."""
    runs = ["00:30", "02:00", "02:00", "03:30", "08:00", "12:10", "16:05"]
    actions = [
        ("00:30", "00:40", 1, False),  # its run is superseded
        ("02:00", "02:05", 1, True),  # the earliest, but not eligible
        ("02:00", "02:30", 1, False),
        ("02:00", "02:45", 1, False),
        ("02:00", "03:00", 9, None),  # a null flag is eligible
        ("02:00", "02:10", 13, False),
        ("02:00", "02:20", 2, False),  # no valid baseline
        ("02:00", "02:20", 3, False),  # no response
        ("02:00", "02:20", 14, False),  # unregistered mill
        ("05:00", "05:10", 1, False),  # no matching run
        ("12:10", "12:20", 1, True),
        ("16:05", "16:10", 1, False),  # in the open slot
    ]
    scans = [
        (1, "00:59", 500, 200, 1),  # before the baseline window
        (1, "01:00", 160, 200, 1),
        (1, "01:05", 170, 200, 0),  # still valid without a low limit
        (1, "01:10", 180, 200, 1),
        (1, "01:20", 155, 200, 1),  # exactly at the threshold
        (1, "01:40", 300, None, 1),  # no high limit
        (1, "02:00", 190, 200, 1),  # only reading in its bucket
        (1, "02:15", 400, 200, 1),  # between the windows
        (1, "02:30", 190, 200, 1),
        (1, "02:50", 200, 200, 1),
        (1, "03:30", 185, 200, 1),
        (1, "03:31", 900, 200, 1),  # after the response window
        (9, "01:30", 200, 250, 1),
        (9, "01:35", 160, 250, 1),  # exactly at the threshold
        (9, "03:00", 190, 250, 1),
        (9, "03:15", 170, 250, 1),
        (9, "04:00", 194, 250, 1),  # in the next slot, but still counted
        (13, "01:15", 700, 1000, 1),  # exactly at the threshold
        (
            13,
            "01:45",
            800,
            1000,
            2,
        ),  # the duplicate low limit doubles this reading's weight
        (13, "01:50", 950, 1000, 1),
        (13, "01:55", NAN, 1000, 1),
        (13, "02:40", 880, 1000, 1),
        (2, "01:30", 100, 200, 1),
        (2, "02:30", 200, 200, 1),
        (3, "01:30", 200, 200, 1),
    ]
    return {
        "runs": [(at(time_str),) for time_str in runs],
        "actions": [
            action_row(at(run), at(applied), *rest) for run, applied, *rest in actions
        ],
        "readings": [
            row
            for mill, time_str, *rest in scans
            for row in scan(mill, at(time_str), *rest)
        ],
    }


EXAMPLE_REPORT = [
    report_row(at("00:00"), caso1m1=20.0, caso2m9=-26.0, caso2mun=30.0),
    report_row(at("04:00"), None),  # no run
    report_row(at("08:00"), None),  # a run, but no action
    report_row(at("12:00")),  # an action, but none eligible
]

# This 60-hour range spans two midnights, a month boundary and the start of European DST.
AWKWARD_START = datetime(2024, 3, 30, 2)
AWKWARD_HOURS = 60


def generate_edge_case_plant(seed: int) -> Tables:
    """Generate plant tables with ties, boundary timestamps, nulls, duplicates and an inconsistent catalog."""
    rng = random.Random(seed)

    def random_timestamp() -> datetime:
        grid_ts = AWKWARD_START + timedelta(
            minutes=10 * rng.randrange(AWKWARD_HOURS * 6)
        )
        return grid_ts + TICK * rng.choice([0, 0, 0, 0, -1, 1, 123_456_789])

    def add_nulls_and_duplicates(rows: list[tuple]) -> list[tuple]:
        with_nulls = [
            tuple(None if rng.random() < 0.015 else field for field in row)
            for row in rows
        ]
        with_duplicates = with_nulls + rng.sample(with_nulls, len(with_nulls) // 12)
        return rng.sample(with_duplicates, len(with_duplicates))

    readings = _generate_edge_case_readings(rng)
    runs = [random_timestamp() for _ in range(45)]
    runs = [run for run in runs if not (run.day == 31 and 8 <= run.hour < 16)]
    runs += [
        datetime(2024, 3, 30, 23, 50),
        datetime(2024, 4, 1),
        datetime(2024, 4, 1, 13),
    ]
    advice = [
        "Añadir agua: 3 m³/h",
        "AÑADIR AGUA",
        " subir carga : a: b",
        "",
        ": x",
        None,
    ]
    actions = [
        (
            rng.randrange(400) * 1_000,
            run,
            run
            + timedelta(
                minutes=rng.choice([-30, 0, 0, 10, 10, 20, 37, 60, 61, 200, 1500])
            ),
            mill,
            rng.choice([False, False, None, True]),
            rng.choice([1.0, 2.0, NAN]),
            rng.choice(advice),
        )
        for run in rng.sample(runs, len(runs) * 2 // 3) + [runs[-3], random_timestamp()]
        for mill in rng.choices([1, 1, 2, 2, 3, 4, 5, 6, 7, 9, 13, 13, 14], k=8)
    ]
    set_points = [
        "Más ALIMENTACIO\u0301N: de 175 a 186 t/h",
        "agua: de 95 a 88.5 m³/h: a",
        "potencia: de 1 a 1.0 kW",
    ]
    actions = [
        (*row[:-1], set_points[n % 3]) if n % 4 == 0 else row
        for n, row in enumerate(actions)
    ]
    late_readings = [
        (
            ts,
            tag,
            rng.choice([0.0, value + 2, 777.0, NAN]),
            ts + timedelta(hours=rng.choice([-1, 1, 48, 49])),
        )
        for ts, tag, value in rng.choices(readings[::9], k=400)
        + [(random_timestamp(), "T1.LO", 1.0)]
    ]
    slots = [
        datetime(2024, 3, 29) + timedelta(hours=4 * n)
        for n in rng.choices(range(26), k=30)
    ]
    report = [
        report_row(
            slot, rng.choice([0.0, 0.0, None]), caso1m1=rng.choice([0.0, 1.5, NAN])
        )
        for slot in [*slots, None, datetime(2024, 3, 28, 17), datetime(2024, 4, 1, 1)]
    ]
    catalog = [row for row in CATALOG if row[3] != 7] + [
        ("T1.FEED", "T1.LO", "T1.HI", 1),
        ("T2.FEED", None, "T3.HI", 10),
        ("T3.FEED", "T3.HI", "T3.HI", -4),
        ("T4.FEED", "T4.LO", "T4.FEED", 12),
        ("T9.FEED", "T9.LO", None, 8),
        ("T13.FEED", "T13.LO", "T13.HI", None),
        ("T13.FEED", "T13.LO", "T1.HI", 14),
        ("T1.POWER", None, None, 1),
        (None, "T1.LO", "ONLY.HI", 1),
    ]
    return {
        "mills": [(5, "M5", "T1.FEED") if mill[0] == 5 else mill for mill in MILLS],
        "catalog": catalog,
        "readings": add_nulls_and_duplicates(readings),
        "late_readings": add_nulls_and_duplicates(late_readings),
        "runs": add_nulls_and_duplicates([(run,) for run in runs * 3]),
        "actions": add_nulls_and_duplicates(actions),
        "report": report + report[:4],
    }


def _generate_edge_case_readings(rng: random.Random) -> list[tuple]:
    """Generate scans at ten-minute intervals, with mill stoppages, frozen values and data gaps."""
    rows = []
    for mill in (1, 2, 3, 4, 7, 9, 13):
        level, threshold = (
            (810, 700) if mill == 13 else (180, 160 if mill == 9 else 155)
        )
        state, high_limit = "running", level / 0.9
        for step in range(-12, AWKWARD_HOURS * 6 + 12):
            if rng.random() < 0.1:
                state = rng.choice(["running"] * 5 + ["stopped", "frozen", "silent"])
                high_limit = round(level / 0.9) + rng.choice([0, 0, -15, 10])
            if state == "silent":
                continue
            grid_ts = AWKWARD_START + timedelta(minutes=10 * step)
            for ts in [grid_ts] + [grid_ts + TICK * rng.choice([-1, 0, 1])] * (
                rng.random() < 0.2
            ):
                feed_by_state = {
                    "running": level + rng.randrange(-8, 9),
                    "stopped": rng.randrange(-1, 3),
                }
                edge_case_value = rng.choice([threshold, 158, 3 * level, -9999, NAN])
                value = (
                    edge_case_value
                    if rng.random() < 0.06
                    else feed_by_state.get(state, level)
                )
                signals = {
                    "FEED": value,
                    "HI": rng.choice([0, NAN]) if rng.random() < 0.03 else high_limit,
                    "LO": NAN if rng.random() < 0.03 else level - 6,
                    "POWER": 8 * feed_by_state.get(state, level) + rng.randrange(40),
                    "WATER": feed_by_state.get(state, level) / 2 + rng.randrange(2),
                }
                logged_signals = [name for name in signals if rng.random() < 0.93]
                rows += [
                    (ts, f"T{mill}.{name}", float(signals[name]))
                    for name in logged_signals
                ]
    unmatched_tags = ["", " T1.FEED", "t2.hi ", "T1.FEED ", "OTHER"]
    return rows + [(rng.choice(rows)[0], tag, 200.0) for tag in unmatched_tags * 4]
