"""Aggregate valid readings into the counts and sums needed to compute means.

``readings.valid_readings`` expands every combination of rows at a timestamp, whereas these operators
only count the combinations. Duplicates are therefore combined map-side and add no shuffle cost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millgain.functions.clock import period_start
from millgain.functions.sql import alias_columns
from millgain.operators.catalog import (
    HIGH_LIMIT,
    LOW_LIMIT,
    ROLE_COLUMNS,
    SIGNAL,
    grinding_entries,
    is_usable,
    has_role,
    route_readings,
)
from millgain.operators.joins import join_summary
from millgain.operators.readings import scan_readings
from millgain.operators.windows import Windows
from millgain.sources.plant import Plant

TOTALS = ("n_readings", "sum_tph", "sum_hl")
INSTANT = ["ts", "n_molino", "entry"]

# Fan-out of each throughput/high-limit pair, from duplicate catalogue entries and the timestamp's low-limit rows.
REPEATS = f"max(copies) * greatest(count_if(role = {LOW_LIMIT}), 1)"


def usable_readings(plant: Plant, within: Windows | None = None) -> DataFrame:
    """Return routed rows that can contribute to a valid reading, optionally limited to the ``within`` windows."""
    readings = route_readings(
        scan_readings(plant, within), grinding_entries(plant), *ROLE_COLUMNS
    ).where(is_usable())
    return within.restrict(readings) if within else readings


def totals_per_instant(readings: DataFrame) -> DataFrame:
    """Aggregate ``usable_readings`` into valid-reading ``TOTALS`` per mill, catalogue entry and timestamp.

    The totals cover all row combinations. ``n_values`` counts only the underlying throughput rows.
    """
    role_aggregates = alias_columns(
        n_values=f"count_if(role = {SIGNAL})",
        n_limits=f"count_if(role = {HIGH_LIMIT})",
        tph=f"sum(value) FILTER (WHERE role = {SIGNAL})",
        hl=f"sum(value) FILTER (WHERE role = {HIGH_LIMIT})",
        repeats=REPEATS,
    )
    totals = alias_columns(
        n_readings="n_values * n_limits * repeats",
        sum_tph="tph * (n_limits * repeats)",
        sum_hl="hl * (n_values * repeats)",
    )
    valid_instants = (
        readings.groupBy(INSTANT)
        .agg(*role_aggregates)
        .where("n_values > 0 AND n_limits > 0")
    )
    return valid_instants.select(*INSTANT, "n_values", *totals)


def plant_instant_totals(plant: Plant, within: Windows | None = None) -> DataFrame:
    """Compute a plant's ``totals_per_instant`` in one scan and one shuffle."""
    return totals_per_instant(usable_readings(plant, within))


def sum_totals() -> list[Column]:
    """Return aggregates that sum the ``TOTALS`` columns, preserving their names."""
    return alias_columns(**{name: f"sum({name})" for name in TOTALS})


def mean_of(sum_column: str) -> Column:
    """Return an aggregate for the per-reading mean of ``sum_tph`` or ``sum_hl``."""
    return F.expr(f"sum({sum_column}) / sum(n_readings)")


def throughput_means(plant: Plant, width_minutes: int) -> DataFrame:
    """Compute mean valid throughput (``tph``) per mill and non-empty clock-aligned ``period``."""
    period = period_start("ts", width_minutes).alias("period")
    return (
        plant_instant_totals(plant)
        .groupBy("n_molino", period)
        .agg(mean_of("sum_tph").alias("tph"))
    )


def weighted_values(plant: Plant, within: Windows | None = None) -> DataFrame:
    """Return valid throughput values, each with its number of row combinations as ``weight``."""
    readings = usable_readings(plant, within)
    counts = readings.where(has_role(SIGNAL)).groupBy(*INSTANT, "value").count()
    aggs = alias_columns(
        pairings=f"count_if(role = {HIGH_LIMIT}) * {REPEATS}",
        n_rows=f"count_if(role = {SIGNAL})",
    )
    fan_out = readings.groupBy(INSTANT).agg(*aggs).where("pairings > 0 AND n_rows > 0")
    return join_summary(counts, fan_out, INSTANT).selectExpr(
        "n_molino", "ts", "value", "count * pairings AS weight"
    )
