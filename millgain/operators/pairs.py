"""Deduplicated valid readings. Low limits only affect duplicate counts, so they are ignored here."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millgain.operators.catalog import (
    HIGH_LIMIT,
    SIGNAL,
    grinding_catalog,
    is_usable,
    has_role,
    route_readings,
)
from millgain.operators.joins import find_skewed_keys, salted_join
from millgain.sources.plant import Plant

MILL_INSTANT = ["ts", "n_molino"]


def pair_candidates(plant: Plant) -> DataFrame:
    """Return the throughput and high-limit readings that are eligible for pairing.

    Each row has its ``role`` and the minimum catalogue ``threshold`` for its limit tag.
    """
    grouped = grinding_catalog(plant).groupBy("n_molino", "tag", "taghl")
    min_thresholds = grouped.agg(F.min("threshold").alias("threshold"))
    routed = route_readings(plant.readings, min_thresholds, SIGNAL, HIGH_LIMIT)
    return routed.where(is_usable()).select(
        "ts", "n_molino", "role", "value", "threshold"
    )


def distinct_throughputs(candidates: DataFrame) -> DataFrame:
    """Return the distinct ``ts``, ``n_molino`` and ``value`` of the throughput rows from ``pair_candidates``."""
    return (
        candidates.where(has_role(SIGNAL)).select("ts", "n_molino", "value").distinct()
    )


def join_throughputs_to_limits(
    throughputs: DataFrame, limits: DataFrame, key_counts: DataFrame | None
) -> DataFrame:
    """Join throughputs to limits on mill and timestamp, keeping values above the limit row's ``threshold``.

    ``key_counts`` has the number of throughputs per join key as ``n_rows``, for salting skewed keys.
    Pass None if no key is skewed.
    """
    if key_counts is None:
        return throughputs.join(limits, MILL_INSTANT).where("value > threshold")
    return salted_join(throughputs, limits, MILL_INSTANT, key_counts).where(
        "value > threshold"
    )


def _paired_with_limits(plant: Plant, *limit_columns: str) -> DataFrame:
    """Pair each distinct throughput with the distinct ``limit_columns`` of limits whose threshold it exceeds."""
    candidates = pair_candidates(plant)
    limits = candidates.where(has_role(HIGH_LIMIT)).withColumnRenamed("value", "hl")
    distinct_limits = limits.groupBy(*MILL_INSTANT, *limit_columns).agg(
        F.min("threshold").alias("threshold")
    )
    pairs = join_throughputs_to_limits(
        distinct_throughputs(candidates),
        distinct_limits,
        find_skewed_keys(candidates.where(has_role(SIGNAL)), MILL_INSTANT),
    )
    return pairs.select("n_molino", "ts", "value", *limit_columns)


def distinct_valid_readings(plant: Plant) -> DataFrame:
    """Return the distinct rows of ``valid_readings``, deduplicating before the join to limit fan-out."""
    return _paired_with_limits(plant, "hl")


def distinct_valid_values(plant: Plant) -> DataFrame:
    """Return the distinct ``n_molino``, ``ts`` and ``value`` of ``valid_readings``."""
    return _paired_with_limits(plant)
