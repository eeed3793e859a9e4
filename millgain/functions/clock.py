"""Date and time arithmetic on plant-local timestamps.

Timestamps are ``timestamp_ntz``. Spark's ``date_trunc``, ``timestampdiff`` and ``unix_micros`` convert
them through the session time zone, giving wrong results around DST changes. These helpers avoid that.
"""

from __future__ import annotations

import math
from datetime import datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from millgain.functions.sql import time_literal
from millgain.settings import MINUTES_PER_DAY


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def moment(value: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal that supports predicate pushdown."""
    return F.expr(time_literal(value))


def minutes(count: int) -> Column:
    """Return an interval literal of ``count`` minutes."""
    return F.expr(f"INTERVAL {count:d} MINUTES")


def clock_resolution() -> Column:
    """Return the timestamp resolution (1 microsecond), used to convert an inclusive bound to an exclusive one."""
    return F.expr("INTERVAL 1 MICROSECOND")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18,6)").cast("double")


def period_start(ts: str, width_minutes: int) -> Column:
    """Return the start of the clock-aligned period containing ``ts``. The width must divide a day evenly.

    This is a tumbling window, so rows with a null ``ts`` are dropped, and each ``select`` or
    ``groupBy`` can contain only one such expression.
    """
    return F.expr(f"window({ts}, '{width_minutes:d} minutes').start")


def common_bucket_minutes(*period_minutes: int) -> int:
    """Return the largest bucket width that aligns with all the given periods, starting from any midnight."""
    return math.gcd(MINUTES_PER_DAY, *period_minutes)


def block_start(ts: str, origin: str, width_minutes: int | str) -> Column:
    """Return the start of the block containing ``ts``, for blocks of any width aligned to ``origin``.

    The arguments are SQL expressions. A date origin is treated as midnight on that date.
    """
    origin = f"CAST({origin} AS TIMESTAMP_NTZ)"
    offset_seconds = f"double(CAST({ts} - {origin} AS DECIMAL(18, 6)))"
    block_index = f"floor({offset_seconds} / (60D * ({width_minutes})))"
    return F.expr(f"{origin} + INTERVAL 1 MINUTE * ({block_index} * ({width_minutes}))")


def day_of(ts: Column | str) -> Column:
    """Return the date part of a timestamp."""
    return _to_column(ts).cast("date")


def month_of(ts: Column | str) -> Column:
    """Return the first day of a timestamp's month."""
    return F.trunc(day_of(ts), "month")


def start_of_day(ts: Column | str) -> Column:
    """Truncate a timestamp to midnight."""
    return day_of(ts).cast("timestamp_ntz")


def floor_datetime(value: datetime, width_minutes: int) -> datetime:
    """Floor a Python datetime to the start of its period, like ``period_start`` but for job parameters."""
    since_midnight = value - datetime.combine(value.date(), time.min)
    return value - since_midnight % timedelta(minutes=width_minutes)


def parse_clock_time(value: datetime | str) -> datetime:
    """Parse a job's time parameter from a datetime or an ISO string such as ``2024-03-01 08:00``.

    Raises:
        ValueError: If the value cannot be parsed or has a time zone. Plant timestamps are naive.
    """
    try:
        parsed = value if isinstance(value, datetime) else datetime.fromisoformat(value)
    except (TypeError, ValueError):
        raise ValueError(
            f"{value!r} is not a time of the form YYYY-MM-DD HH:MM"
        ) from None
    if parsed.tzinfo is not None:
        raise ValueError(
            f"{value!r} names a time zone; give the plant's clock time without one"
        )
    return parsed
