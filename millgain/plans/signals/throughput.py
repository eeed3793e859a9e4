"""Resampling, gap filling and smoothing of the mills' irregular throughput readings."""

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
    SIGNAL,
    mill_catalog,
    has_role,
    route_readings,
    value_for_role,
)
from millgain.operators.pairs import distinct_valid_values, pair_candidates
from millgain.operators.readings import finite_readings, scan_readings
from millgain.operators.selection import WeightedGroups
from millgain.operators.series import (
    CHUNK_MINUTES,
    Chunks,
    accumulate,
    chunked_points,
    smooth,
    within_chunk,
)
from millgain.operators.windows import JOIN_CELL_MINUTES, Windows
from millgain.sources.plant import Plant
from millgain.sources.workspace import materialize

MILL = ["n_molino"]

# Gaps are exploded in batches of this many buckets to avoid building a large array in a single row.
BUCKETS_PER_BATCH = 4_096


def non_negative_throughputs(plant: Plant) -> DataFrame:
    """Return the mills' finite, non-negative throughput readings, without applying thresholds or limits."""
    return plant.mills.by_tag(finite_readings(plant.readings)).where(
        F.col("value") >= 0
    )


def latest_limit_per_hour(limits: DataFrame) -> DataFrame:
    """Return the latest routed high limit per mill and clock hour, using map-side partial aggregation."""
    hourly_groups = limits.groupBy("n_molino", period_start("ts", JOIN_CELL_MINUTES))
    latest = hourly_groups.agg(F.max(F.struct("ts", "value")).alias("last"))
    return latest.select("n_molino", "last.*", F.lit(HIGH_LIMIT).alias("role"))


def forward_fill_limits(plant: Plant, within: Windows | None = None) -> DataFrame:
    """Return throughput per mill and timestamp, with its ``chunk`` and the forward-filled high limit ``hl``.

    ``hl_at`` is when that limit was logged. If ``within`` is given, only throughputs in and just before
    those windows are returned. Their limit can be arbitrarily old, but only the latest limit of each
    earlier hour can apply, so the others are not shuffled.
    """
    limit_tags = mill_catalog(plant).select("n_molino", "taghl").distinct()
    throughput_tags = plant.mills.to_frame(plant.spark).select("n_molino", "tag")
    entries = throughput_tags.unionByName(limit_tags, allowMissingColumns=True)
    readings = route_readings(
        finite_readings(scan_readings(plant, within)), entries, SIGNAL, HIGH_LIMIT
    )
    if within:
        hourly_limits = latest_limit_per_hour(
            route_readings(finite_readings(plant.readings), limit_tags, HIGH_LIMIT)
        )
        readings = materialize(
            within.restrict_from_the_hour(readings)
            .drop("tag")
            .unionByName(hourly_limits)
        )
    chunks = Chunks(readings, MILL)
    points = (
        readings.groupBy("ts", "n_molino")
        .agg(
            F.max(value_for_role(SIGNAL)).alias("value"),
            F.max(value_for_role(HIGH_LIMIT)).alias("hl"),
        )
        .withColumn("hl_at", F.when(F.isnotnull("hl"), F.col("ts")))
    )
    latest_limit_aggs = {"hl_at": F.max("hl_at"), "hl": F.max_by("hl", "hl_at")}
    return accumulate(
        chunks.assign(points),
        MILL,
        wanted=F.isnotnull("value"),
        forwards=latest_limit_aggs,
    )


def with_carried_limit(plant: Plant, within: Windows | None = None) -> DataFrame:
    """Return the result of ``forward_fill_limits`` without the ``chunk`` column."""
    return forward_fill_limits(plant, within).select(
        "n_molino", "ts", "value", "hl_at", "hl"
    )


def resample_throughput(
    plant: Plant, bucket_minutes: int = 15, max_gap_buckets: int = 4
) -> DataFrame:
    """Resample each mill's history to mean throughput per bucket, linearly interpolating short gaps."""
    measured = (
        non_negative_throughputs(plant)
        .groupBy("ts", "n_molino")
        .agg(F.max("value").alias("value"))
        .groupBy("n_molino", period_start("ts", bucket_minutes).alias("bucket"))
        .agg(F.avg("value").alias("tph"))
    )
    mill_window = Window.partitionBy("n_molino").orderBy("bucket")
    buckets_to_next = seconds_between("bucket", F.lead("bucket").over(mill_window)) / (
        60 * bucket_minutes
    )
    n_steps = F.col("n_steps")
    step = F.col("step")
    batch = F.col("batch")
    tph = F.col("tph")
    steps = (
        measured.withColumns(
            {
                "n_steps": F.coalesce(buckets_to_next.cast("long"), F.lit(1)),
                "next_tph": F.lead(tph).over(mill_window),
            }
        )
        .withColumn(
            "batch",
            F.explode(F.sequence(F.lit(0), n_steps - 1, F.lit(BUCKETS_PER_BATCH))),
        )
        .withColumn(
            "step",
            F.explode(
                F.sequence(batch, F.least(batch + BUCKETS_PER_BATCH, n_steps) - 1)
            ),
        )
    )
    is_short_gap = n_steps <= max_gap_buckets + 1
    interpolated_tph = tph + (F.col("next_tph") - tph) * (step / n_steps)
    origin = (
        F.when(step == 0, "measured")
        .when(is_short_gap, "interpolated")
        .otherwise("missing")
    )
    return steps.select(
        "n_molino",
        (F.col("bucket") + minutes(bucket_minutes) * step).alias("bucket_start"),
        F.when(step == 0, tph).when(is_short_gap, interpolated_tph).alias("tph"),
        origin.alias("origin"),
    )


def tonnes_per_slot(plant: Plant, max_hold_minutes: int = 30) -> DataFrame:
    """Compute tonnes ground per mill and slot, holding each value until the next, up to ``max_hold_minutes``."""
    slot_minutes = plant.settings.slot_minutes

    def get_hold_end(start_col: str, next_ts: Column) -> Column:
        max_end = F.col(start_col) + minutes(max_hold_minutes)
        return F.least(F.coalesce(next_ts, start_col), max_end)

    readings = non_negative_throughputs(plant)
    chunks = Chunks(readings, MILL, common_bucket_minutes(slot_minutes, CHUNK_MINUTES))
    hold_seconds = seconds_between(
        "ts", get_hold_end("ts", F.lead("ts").over(within_chunk(MILL)))
    )
    per_chunk = (
        chunks.points(readings)
        .withColumn("seconds", hold_seconds)
        .groupBy("chunk", "n_molino")
        .agg(
            F.sum("seconds").alias("inner_seconds"),
            F.sum(F.col("seconds") * F.col("value")).alias("inner_amount"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.max_by("value", "ts").alias("last_value"),
        )
    )

    # Each chunk falls within one slot. Only its last value's hold interval can extend into later slots.
    next_chunk_ts = F.lead("first_ts").over(
        Window.partitionBy("n_molino").orderBy("chunk")
    )
    slot = F.col("slot")
    slot_length = minutes(slot_minutes)
    tail_seconds = seconds_between(
        F.greatest("last_ts", slot), F.least("tail_end", slot + slot_length)
    )
    is_chunk_slot = (slot == F.col("home")).cast("int")
    return (
        per_chunk.withColumn("tail_end", get_hold_end("last_ts", next_chunk_ts))
        .withColumn("home", period_start("chunk", slot_minutes))
        .withColumn("slot", F.explode(F.sequence("home", "tail_end", slot_length)))
        .groupBy("n_molino", "slot")
        .agg(
            (F.sum(is_chunk_slot * F.col("inner_seconds") + tail_seconds) / 3600).alias(
                "covered_hours"
            ),
            (
                F.sum(
                    is_chunk_slot * F.col("inner_amount")
                    + tail_seconds * F.col("last_value")
                )
                / 3600
            ).alias("tonnes"),
        )
        .where(F.col("covered_hours") > 0)
    )


def find_spikes(plant: Plant, min_mads: float = 6.0) -> DataFrame:
    """Return distinct valid readings more than ``min_mads`` MADs from the median for their mill and slot."""
    slot = period_start("ts", plant.settings.slot_minutes)
    readings = distinct_valid_values(plant).withColumn("slot", slot)
    mad = F.col("mad")
    return (
        WeightedGroups.of(readings, ["slot", "n_molino"])
        .with_median_and_mad()
        .where((mad > 0) & (F.abs(F.col("value") - F.col("median")) > mad * min_mads))
        .select("n_molino", "ts", "value", F.col("median").alias("median_value"), mad)
    )


def smoothed_throughput(plant: Plant, half_life_minutes: float = 15.0) -> DataFrame:
    """Return the maximum valid throughput per mill and timestamp, with its exponentially smoothed value."""
    lowest_threshold = F.min(F.when(has_role(HIGH_LIMIT), F.col("threshold")))
    points = chunked_points(
        pair_candidates(plant),
        MILL,
        value=F.max(value_for_role(SIGNAL)),
        threshold=lowest_threshold,
    ).where("value > threshold")
    return smooth(points, MILL, half_life_minutes).select(
        "n_molino", "ts", "value", "smoothed"
    )


def carried_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every throughput reading with the last known high limit, regardless of the limit's age."""
    return with_carried_limit(Plant.from_folder(spark, data_dir))


def throughput_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each mill's throughput to 15-minute buckets, interpolating gaps of up to an hour."""
    return resample_throughput(Plant.from_folder(spark, data_dir))


def shift_tonnage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tonnes ground per mill and slot, as a reference for evaluating gains."""
    return tonnes_per_slot(Plant.from_folder(spark, data_dir))


def throughput_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid readings that are outliers within their slot and could distort a gain."""
    return find_spikes(Plant.from_folder(spark, data_dir))


def throughput_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an exponentially smoothed baseline per mill and timestamp, with a 15-minute half-life."""
    return smoothed_throughput(Plant.from_folder(spark, data_dir))
