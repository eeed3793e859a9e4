"""Streaming views for the control room: the latest value of each signal, and stoppage alerts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millgain.functions.clock import (
    common_bucket_minutes,
    day_of,
    minutes,
    moment,
    period_start,
)
from millgain.operators.joins import materialize_with_stats
from millgain.operators.readings import finite_readings, with_lowest_threshold
from millgain.schemas import DATE, DOUBLE, FLAG, LONG, TEXT, TIME, build_schema
from millgain.sources.plant import Plant
from millgain.sources.store import Store, by_day
from millgain.sources.workspace import materialize
from millgain.streaming.job import StreamingJob
from millgain.streaming.replay import replay

STALE_AFTER_MINUTES = 60
BURST_GAP_MINUTES = 20
MIN_BURST_INSTANTS = 3

SIGNAL_STATUS_SCHEMA = build_schema(
    tag=TEXT, latest_ts=TIME, latest_value=DOUBLE, n_readings=LONG, is_stale=FLAG
)
LOW_READING_SCHEMA = build_schema(n_molino=LONG, ts=TIME, value=DOUBLE)
BURST_SCHEMA = build_schema(
    n_molino=LONG, first_ts=TIME, last_ts=TIME, n_instants=LONG, min_value=DOUBLE
)


class SignalStatusJob(StreamingJob):
    """Tracks each signal's latest value. A signal is stale if it lags too far behind the latest reading overall.

    State is only one row per tag, so this job uses Spark's built-in streaming aggregation.
    """

    output_mode = "complete"
    # Each state partition writes a file per batch, and a few partitions are enough for one row per tag.
    conf = {"spark.sql.shuffle.partitions": "4"}

    def __init__(self, plant: Plant, store: Store) -> None:
        super().__init__(plant, store)
        self._board = store.table("board", SIGNAL_STATUS_SCHEMA)

    def prepare(self, streaming_plant: Plant) -> DataFrame:
        latest_reading = F.max(F.struct("ts", "value"))
        return (
            finite_readings(streaming_plant.readings)
            .groupBy("tag")
            .agg(
                latest_reading["ts"].alias("latest_ts"),
                latest_reading["value"].alias("latest_value"),
                F.count("*").alias("n_readings"),
            )
        )

    def absorb(self, batch_df: DataFrame) -> None:
        signals = materialize_with_stats(batch_df, now="max(latest_ts)")
        is_stale = F.col("latest_ts") < moment(signals.figures["now"]) - minutes(
            STALE_AFTER_MINUTES
        )
        self._board.replace(signals.frame.withColumn("is_stale", is_stale))

    def read(self) -> DataFrame:
        return self._board.read()


def burst_pieces(low_readings: DataFrame) -> DataFrame:
    """Pre-aggregate each mill's low readings into time buckets too short to contain a gap between bursts."""
    return (
        low_readings.groupBy(
            "n_molino", period_start("ts", common_bucket_minutes(BURST_GAP_MINUTES))
        )
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count_distinct("ts").alias("n_instants"),
            F.min("value").alias("min_value"),
        )
        .select(BURST_SCHEMA.names)
    )


def merge_bursts(partial_bursts: DataFrame) -> DataFrame:
    """Sessionize each mill's ``burst_pieces``, merging those at most ``BURST_GAP_MINUTES`` apart."""
    mill_window = Window.partitionBy("n_molino").orderBy("first_ts")
    is_new_burst = F.col("first_ts") > F.lag("last_ts").over(mill_window) + minutes(
        BURST_GAP_MINUTES
    )
    return (
        partial_bursts.withColumn("burst", F.count_if(is_new_burst).over(mill_window))
        .groupBy("n_molino", "burst")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("n_instants").alias("n_instants"),
            F.min("min_value").alias("min_value"),
        )
        .drop("burst")
    )


class StoppageAlertJob(StreamingJob):
    """Maintains one alert per burst of readings below a mill's threshold.

    A late reading can extend a burst or merge two. Every burst, however short, is therefore indexed under
    each day on which a reading could extend it. A batch looks up the bursts for its own days and recomputes
    them from the partial aggregates of the days they span. No other partitions are read or written.
    """

    def __init__(self, plant: Plant, store: Store) -> None:
        super().__init__(plant, store)
        self._low_readings = store.table(
            "low_readings", LOW_READING_SCHEMA, by_day("ts")
        )
        self._pieces = store.table("burst_pieces", BURST_SCHEMA, by_day("first_ts"))
        self._bursts = store.table(
            "bursts", build_schema(BURST_SCHEMA, listed_on=DATE), by_day("listed_on")
        )
        self._alerts = store.table("alerts", BURST_SCHEMA, by_day("first_ts"))

    def prepare(self, streaming_plant: Plant) -> DataFrame:
        is_low = (F.col("value") >= 0) & (F.col("value") < F.col("threshold"))
        return (
            with_lowest_threshold(streaming_plant)
            .where(is_low)
            .select(LOW_READING_SCHEMA.names)
        )

    def absorb(self, batch_df: DataFrame) -> None:
        batch_days = self._low_readings.append(batch_df)
        if not batch_days:
            return
        self._pieces.replace(
            burst_pieces(self._low_readings.read(batch_days)), batch_days
        )

        gap = minutes(BURST_GAP_MINUTES)
        burst_days = F.sequence(
            day_of(F.col("first_ts") - gap), day_of(F.col("last_ts") + gap)
        )
        scan_days = {
            date.fromisoformat(day) + timedelta(days=offset)
            for day in batch_days
            for offset in (-1, 0, 1)
        }
        scan_days.update(
            day
            for (day,) in self._bursts.read(batch_days)
            .select(F.explode(burst_days))
            .distinct()
            .collect()
        )
        partitions = [day.isoformat() for day in scan_days]

        is_affected = F.arrays_overlap(
            burst_days.cast("array<string>"), F.split(F.lit(",".join(batch_days)), ",")
        )
        bursts = materialize(
            merge_bursts(self._pieces.read(partitions)).where(is_affected)
        )
        self._bursts.replace_where(
            is_affected,
            bursts.withColumn("listed_on", F.explode(burst_days)),
            partitions,
        )
        self._alerts.replace_where(
            is_affected,
            bursts.where(F.col("n_instants") >= MIN_BURST_INSTANTS),
            partitions,
        )

    def read(self) -> DataFrame:
        return self._alerts.read()


def stream_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each signal, flagging stale signals."""
    return replay(SignalStatusJob, Plant.from_folder(spark, data_dir))


def stream_stoppage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per burst of at least three readings below a mill's grinding threshold."""
    return replay(StoppageAlertJob, Plant.from_folder(spark, data_dir))
