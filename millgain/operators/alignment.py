"""Putting each reading beside the limits that were logged at the same instant.

A signal and its limits are scanned together and shuffled once, by instant, and each reading then takes
the few limits of its instant along. Nothing is stored on the way.

An instant that was logged a great many times would make that one task's work. A thin sample of the
times and tags names such instants beforehand, and only their rows are stored, counted, and dealt over a
grid of tasks. Both ways give the same rows, so the sample decides the plan and never the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millgain.operators.catalog import (
    HIGH_LIMIT,
    LOW_LIMIT,
    ROLE_COLUMNS,
    SIGNAL,
    has_role,
    route_readings,
)
from millgain.operators.joins import (
    MaterializedFrame,
    find_skewed_keys,
    materialize_with_stats,
)
from millgain.operators.windows import Windows
from millgain.session import meanwhile
from millgain.sources.workspace import materialize

# The column in which each role's value ends up.
LIMITS = {LOW_LIMIT: "ll", HIGH_LIMIT: "hl"}
VALUES = {SIGNAL: "value", **LIMITS}
INSTANT = ["ts", "entry"]

ROWS_PER_PART = 1_024


def _with_limit_arrays(routed: DataFrame, cell: Sequence[str]) -> DataFrame:
    """The signal's rows, with the limits of their cell as ``all_ll`` and ``all_hl``. Structs keep the nulls."""
    lists = [
        f"collect_list(if(role = {role}, struct(value), NULL)) OVER (PARTITION BY {', '.join(cell)}) AS all_{name}"
        for role, name in LIMITS.items()
    ]
    # Left to itself, the window would build its structs first, and shuffle and sort them with every row.
    in_order = routed.repartition(*cell).sortWithinPartitions(*cell)
    return in_order.selectExpr("*", *lists).where(has_role(SIGNAL))


def _with_limit_arrays_salted(crowded: DataFrame) -> DataFrame:
    """``_with_limit_lists`` for the rows of crowded instants, whose lists come in parts.

    Each role's rows are cut into parts. A cell of the grid is one part of each role, so a row goes to
    its own part along its role's axis and to every part along the other two.
    """
    rows = materialize(crowded.withColumn("serial", F.monotonically_increasing_id()))
    counts = [
        F.count_if(has_role(role)).alias(f"n_{name}") for role, name in VALUES.items()
    ]
    placed = rows.join(
        materialize_with_stats(rows.groupBy(INSTANT).agg(*counts)).for_join, INSTANT
    )
    for role, name in VALUES.items():
        n_parts = f"(n_{name} DIV {ROWS_PER_PART} + 1)"
        parts = f"if(role = {role}, array(pmod(xxhash64(serial), {n_parts})), sequence(0, {n_parts} - 1))"
        placed = placed.selectExpr("*", f"explode({parts}) AS part_{name}")
    signals = _with_limit_arrays(
        placed, [*INSTANT, *(f"part_{name}" for name in VALUES.values())]
    )
    # A part may be empty by chance; only an instant without any such limit gets a null.
    return signals.where(
        " AND ".join(
            f"(size(all_{name}) > 0 OR n_{name} = 0)" for name in LIMITS.values()
        )
    )


def align_limits(
    readings: DataFrame,
    catalog: DataFrame,
    within: Windows | None = None,
    only: Column | None = None,
) -> DataFrame:
    """Each timed reading with each catalogue row of its tag, and each low and high limit of its instant.

    The result has ``ts``, ``value``, the limits ``ll`` and ``hl``, which are null where none was logged,
    and the catalogue's columns. To keep only what lies ``within`` windows, those need ``n_molino``.

    ``only`` is a condition on a logged row's ``role`` and ``value`` and on the catalogue's columns, its
    tags apart. A row that fails it counts as never logged, and is not shuffled.
    """

    def find_crowds() -> MaterializedFrame:
        return materialize_with_stats(
            find_skewed_keys(
                within.clip(readings) if within else readings, ["ts", "tag"]
            )
        )

    def by_entry(rows: DataFrame) -> DataFrame:
        handed = route_readings(rows, entries.frame, *ROLE_COLUMNS)
        return within.restrict(handed) if within else handed

    with meanwhile(readings.sparkSession, find_crowds) as search:
        entries = materialize_with_stats(
            catalog.withColumn("entry", F.monotonically_increasing_id())
        )
        routed = (
            by_entry(readings)
            .where(F.lit(True) if only is None else only)
            .select(*INSTANT, "role", "value")
        )
    crowds = search.result()
    if crowds.n_rows:
        instants = materialize_with_stats(
            by_entry(crowds.frame).select(INSTANT).distinct()
        ).for_join
        signals = _with_limit_arrays(
            routed.join(instants, INSTANT, "left_anti"), INSTANT
        )
        signals = signals.union(
            _with_limit_arrays_salted(
                routed.join(instants, INSTANT, "left_semi")
            ).select(signals.columns)
        )
    else:
        signals = _with_limit_arrays(routed, INSTANT)
    for name in LIMITS.values():
        signals = signals.selectExpr("*", f"inline_outer(all_{name}) AS {name}")
    return (
        signals.select(*INSTANT, *VALUES.values())
        .join(entries.for_join, "entry")
        .drop("entry")
    )
