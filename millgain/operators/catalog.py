"""Look up mills in the signal catalogue and route readings to catalogue entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millgain.functions.rules import grinding_threshold
from millgain.functions.sql import alias_columns
from millgain.operators.joins import join_on_tag
from millgain.sources.plant import Plant

# The roles a tag can have for a signal, and the catalogue column that holds the tag for each role.
SIGNAL, LOW_LIMIT, HIGH_LIMIT = range(3)
ROLE_COLUMNS = {SIGNAL: "tag", LOW_LIMIT: "tagll", HIGH_LIMIT: "taghl"}


def mill_catalog(plant: Plant) -> DataFrame:
    """Return the catalogue rows for the mills' throughput tags, with ``n_molino`` and ``threshold``."""
    threshold = grinding_threshold(plant.settings.thresholds)
    return plant.mills.by_tag(plant.catalog).withColumn("threshold", threshold)


def grinding_catalog(plant: Plant) -> DataFrame:
    """Return the ``mill_catalog`` rows that have the threshold and high-limit tag a valid reading requires."""
    return mill_catalog(plant).where("threshold IS NOT NULL AND taghl IS NOT NULL")


def grinding_entries(plant: Plant) -> DataFrame:
    """Deduplicate ``grinding_catalog``, adding a per-mill ``entry`` number and the row count as ``copies``."""
    entry_number = (
        "row_number() OVER (PARTITION BY n_molino ORDER BY tagll, taghl, threshold)"
    )
    return (
        grinding_catalog(plant)
        .repartition("n_molino")
        .groupBy("n_molino", "tag", "tagll", "taghl", "threshold")
        .agg(*alias_columns(copies="count(*)", entry=entry_number))
    )


def lowest_thresholds(plant: Plant) -> DataFrame:
    """Return the minimum ``threshold`` for each throughput ``tag`` that has one."""
    return (
        mill_catalog(plant)
        .groupBy("tag")
        .agg(*alias_columns(threshold="min(threshold)"))
        .dropna()
    )


def route_readings(readings: DataFrame, entries: DataFrame, *roles: int) -> DataFrame:
    """Join each timestamped reading to the catalogue entries that reference its tag in one of ``roles``.

    Adds ``role`` and the entries' non-tag columns, so that a signal and its limits can be combined
    with a single scan and aggregation.
    """
    non_tag_cols = [
        name for name in entries.columns if name not in ROLE_COLUMNS.values()
    ]
    map_args = ", ".join(f"{role}, {ROLE_COLUMNS[role]}" for role in roles)
    lookup = entries.selectExpr(
        *non_tag_cols, f"explode(map({map_args})) AS (role, tag)"
    )
    return join_on_tag(readings.where("ts IS NOT NULL"), lookup)


def has_role(role: int) -> Column:
    """Return whether a routed reading has the given role."""
    return F.expr(f"role = {role}")


def value_for_role(role: int) -> Column:
    """Return a routed reading's value if it has the given role, otherwise null."""
    return F.expr(f"if(role = {role}, value, NULL)")


def is_usable() -> Column:
    """Return whether a routed reading can contribute to a valid reading. Low limits pass regardless of value."""
    threshold_check = f"role = {HIGH_LIMIT} OR value > threshold"
    return F.expr(
        f"role = {LOW_LIMIT} OR (value IS NOT NULL AND NOT isnan(value) AND ({threshold_check}))"
    )
