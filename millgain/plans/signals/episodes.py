"""Detection of signal gaps, flatlines, mill stoppages and limit excursions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millgain.functions.clock import (
    common_bucket_minutes,
    minutes,
    period_start,
    seconds_between,
)
from millgain.operators.catalog import (
    HIGH_LIMIT,
    LOW_LIMIT,
    SIGNAL,
    route_readings,
    value_for_role,
)
from millgain.operators.joins import join_on_tag
from millgain.operators.readings import finite_readings, with_lowest_threshold
from millgain.operators.series import chunked_points, stretches
from millgain.sources.plant import Plant


def lasts_at_least(min_minutes: int) -> Column:
    """Return a predicate for intervals spanning at least ``min_minutes`` from first to last point."""
    return F.col("last_ts") >= F.col("first_ts") + minutes(min_minutes)


def catalogued_points(plant: Plant, *tag_columns: str) -> DataFrame:
    """Return ``chunked_points`` for the tags listed in any of the catalogue's ``tag_columns``."""
    tags = plant.catalog.select(F.explode(F.array(*tag_columns)).alias("tag"))
    return chunked_points(
        join_on_tag(finite_readings(plant.readings), tags, "left_semi"), ["tag"]
    )


def find_gaps(readings: DataFrame, longer_than_minutes: int = 60) -> DataFrame:
    """Find gaps longer than the given duration between consecutive finite readings of each tag.

    Such a gap cannot fit inside a time bucket of at most that duration, so only each bucket's first
    and last timestamps need sorting.
    """
    bucket_start = period_start("ts", common_bucket_minutes(longer_than_minutes))
    bucket_bounds = (
        finite_readings(readings)
        .groupBy("tag", bucket_start)
        .agg(F.min("ts").alias("gap_end"), F.max("ts").alias("last_ts"))
    )
    gap_start = F.lag("last_ts").over(Window.partitionBy("tag").orderBy("last_ts"))
    return (
        bucket_bounds.select("tag", gap_start.alias("gap_start"), "gap_end")
        .where(F.col("gap_end") > F.col("gap_start") + minutes(longer_than_minutes))
        .withColumn("gap_minutes", seconds_between("gap_start", "gap_end") / 60)
    )


def find_flatlines(
    plant: Plant, min_minutes: int = 60, min_instants: int = 3
) -> DataFrame:
    """Find intervals in which a catalogued signal's value was exactly constant."""
    is_flatline = lasts_at_least(min_minutes) & (F.col("n_instants") >= min_instants)
    flatlines = stretches(
        catalogued_points(plant, "tag"), ["tag"], "value", keep=is_flatline
    )
    return flatlines.select("tag", "first_ts", "last_ts", "n_instants", "value")


def find_stoppages(plant: Plant, min_minutes: int = 15) -> DataFrame:
    """Find intervals in which a mill stayed at or below its lowest grinding threshold."""
    # Flag readings at scan time to keep values and thresholds out of the shuffle and sort.
    flagged = with_lowest_threshold(plant).withColumn(
        "is_low", F.col("value") <= F.col("threshold")
    )
    points = chunked_points(flagged, ["n_molino"], is_low=F.every("is_low"))
    stoppages = stretches(
        points,
        ["n_molino"],
        "is_low",
        keep=F.col("is_low") & lasts_at_least(min_minutes),
    )
    return stoppages.select(
        "n_molino",
        F.col("first_ts").alias("stopped_at"),
        F.col("last_ts").alias("last_low_at"),
        F.col("next_ts").alias("resumed_at"),
        "n_instants",
    )


def find_excursions(plant: Plant) -> DataFrame:
    """Find intervals in which a signal was outside its limits, skipping timestamps missing either limit."""
    catalog_entries = plant.catalog.dropna(subset="tag").select(
        F.col("tag").alias("signal"), "tag", "tagll", "taghl"
    )
    points = chunked_points(
        route_readings(
            finite_readings(plant.readings),
            catalog_entries.distinct(),
            SIGNAL,
            LOW_LIMIT,
            HIGH_LIMIT,
        ),
        ["signal"],
        value=F.max(value_for_role(SIGNAL)),
        low=F.min(value_for_role(LOW_LIMIT)),
        high=F.max(value_for_role(HIGH_LIMIT)),
    ).dropna()
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    classified = points.withColumns(
        {
            "side": F.when(value > high, "above").when(value < low, "below"),
            "peak_excess": F.when(value > high, value - high).otherwise(low - value),
        }
    )
    excursions = stretches(
        classified, ["signal"], "side", keep=F.isnotnull("side"), peaks=["peak_excess"]
    )
    return excursions.select(
        F.col("signal").alias("tag"),
        "first_ts",
        "last_ts",
        "side",
        "n_instants",
        "peak_excess",
    )


def limit_settings(plant: Plant) -> DataFrame:
    """Build an SCD Type 2 history of each limit; ``valid_to`` is null for the current setting."""
    return stretches(
        catalogued_points(plant, "tagll", "taghl"), ["tag"], "value"
    ).select(
        "tag",
        F.col("first_ts").alias("valid_from"),
        F.col("next_ts").alias("valid_to"),
        "value",
        "n_instants",
    )


def signal_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return intervals in which a signal had no usable reading for more than an hour."""
    return find_gaps(Plant.from_folder(spark, data_dir).readings)


def stuck_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return intervals in which a sensor reported a constant value for at least an hour."""
    return find_flatlines(Plant.from_folder(spark, data_dir))


def mill_stoppages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return intervals of 15 minutes or more in which a mill was stopped or at or below its threshold."""
    return find_stoppages(Plant.from_folder(spark, data_dir))


def limit_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return intervals in which a signal breached its high or low limit, with the peak excess."""
    return find_excursions(Plant.from_folder(spark, data_dir))


def limit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive identical limit readings into settings with validity intervals."""
    return limit_settings(Plant.from_folder(spark, data_dir))
