"""Clean throughput readings and align them with their limits.

A reading is *valid* if it exceeds its equipment's grinding threshold and a high limit was logged
at exactly the same timestamp. Rows are not deduplicated: a valid reading appears once for every
combination of catalogue row, high-limit row and low-limit row, where a missing low limit counts as
one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millgain.functions.numbers import is_finite, is_present
from millgain.functions.rules import grinding_threshold
from millgain.operators.alignment import align_limits
from millgain.operators.catalog import (
    grinding_catalog,
    is_usable,
    lowest_thresholds,
    value_for_role,
)
from millgain.operators.joins import join_on_tag
from millgain.operators.windows import Windows
from millgain.settings import ThresholdBand
from millgain.sources.plant import Plant

# Tag suffixes. A mill's other tags are derived by replacing FEED in its throughput tag.
FEED, POWER, WATER = ".FEED", ".POWER", ".WATER"


def scan_readings(plant: Plant, windows: Windows | None) -> DataFrame:
    """Return the plant's readings, pruning days outside any given ``windows`` if the storage supports it."""
    return plant.readings_on(windows.days) if windows else plant.readings


def finite_readings(readings: DataFrame) -> DataFrame:
    """Filter to readings that have a tag, a timestamp and a finite value."""
    return readings.where(F.isnotnull("tag") & F.isnotnull("ts") & is_finite("value"))


def with_lowest_threshold(plant: Plant) -> DataFrame:
    """Join finite throughput readings to ``lowest_thresholds``, dropping mills without a threshold."""
    throughput = plant.mills.by_tag(finite_readings(plant.readings))
    return join_on_tag(throughput, lowest_thresholds(plant))


def mill_signals(
    plant: Plant, within: Windows | None = None, **suffixes: str
) -> DataFrame:
    """Return the maximum finite value of each named signal, such as ``power=POWER``, per mill and timestamp."""
    tags = [
        F.replace("tag", F.lit(FEED), F.lit(suffix)) for suffix in suffixes.values()
    ]
    lookup = plant.mills.to_frame(plant.spark).select(
        "n_molino", F.posexplode(F.array(*tags)).alias("role", "tag")
    )
    routed = join_on_tag(finite_readings(scan_readings(plant, within)), lookup)
    aggregates = [
        F.max(value_for_role(role)).alias(name) for role, name in enumerate(suffixes)
    ]
    return (
        (within.restrict(routed) if within else routed)
        .groupBy("ts", "n_molino")
        .agg(*aggregates)
    )


def attach_tag_metadata(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join timestamped readings to the catalogue on ``tag``, with one output row per matching catalogue row."""
    return join_on_tag(readings.where("ts IS NOT NULL"), catalog)


def mask_low_readings(
    readings: DataFrame, thresholds: Sequence[ThresholdBand]
) -> DataFrame:
    """Set ``value`` to null unless it is strictly above the threshold for its ``related_equipment``."""
    value = F.col("value")
    is_grinding = value > grinding_threshold(thresholds)
    return readings.withColumn("value", F.when(is_grinding & is_present(value), value))


def drop_incomplete(readings: DataFrame) -> DataFrame:
    """Drop readings that are missing a value or a high limit. The low limit is optional."""
    return readings.where(is_present("value") & is_present("hl"))


def valid_readings(plant: Plant, within: Windows | None = None) -> DataFrame:
    """Return ``n_molino``, ``ts``, ``value`` and ``hl`` of each valid reading, once per catalogue and limit match.

    Rows that cannot contribute to a valid reading, or fall outside ``within``, are dropped before any shuffle.
    """
    aligned = align_limits(
        scan_readings(plant, within), grinding_catalog(plant), within, only=is_usable()
    )
    return drop_incomplete(aligned).select("n_molino", "ts", "value", "hl")
