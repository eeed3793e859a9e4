"""Streaming jobs that join throughput readings to their high limits and compute the trailing baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millgain.functions.clock import minutes, period_start
from millgain.functions.rules import classify_case
from millgain.operators.catalog import HIGH_LIMIT, SIGNAL, has_role
from millgain.operators.joins import find_skewed_keys, materialize_with_stats
from millgain.operators.pairs import (
    MILL_INSTANT,
    join_throughputs_to_limits,
    pair_candidates,
)
from millgain.operators.tasks import repartition_by_size
from millgain.operators.totals import mean_of
from millgain.schemas import DOUBLE, INT, LONG, TIME, build_schema
from millgain.sources.plant import Plant
from millgain.sources.store import Store, by_day
from millgain.streaming.job import StreamingJob
from millgain.streaming.lookups import scan_batch_time_range
from millgain.streaming.replay import replay

PAIR_CANDIDATE_SCHEMA = build_schema(
    ts=TIME, n_molino=LONG, role=INT, value=DOUBLE, threshold=DOUBLE
)
PAIR_SCHEMA = build_schema(n_molino=LONG, ts=TIME, value=DOUBLE, hl=DOUBLE)
WINDOW_KEY = build_schema(n_molino=LONG, window_end=TIME)
BUCKET_SCHEMA = build_schema(
    WINDOW_KEY, bucket=TIME, n_readings=LONG, sum_tph=DOUBLE, sum_hl=DOUBLE
)
BASELINE_SCHEMA = build_schema(
    WINDOW_KEY, n_buckets=LONG, baseline=DOUBLE, baseline_hl=DOUBLE, caso=INT
)


def new_pairs(candidates: DataFrame, key_counts: DataFrame | None = None) -> DataFrame:
    """Return the distinct throughput/limit pairs, excluding those formed by ``was_known`` rows alone."""
    throughputs = (
        candidates.where(has_role(SIGNAL))
        .groupBy("ts", "n_molino", "value")
        .agg(F.max("was_known").alias("was_known"))
    )
    limits = (
        candidates.where(has_role(HIGH_LIMIT))
        .groupBy("ts", "n_molino", F.col("value").alias("hl"))
        .agg(
            F.min("threshold").alias("threshold"),
            F.min(F.when(F.col("was_known"), F.col("threshold"))).alias(
                "known_threshold"
            ),
        )
    )
    already_paired = F.col("was_known") & (F.col("value") > F.col("known_threshold"))
    return (
        join_throughputs_to_limits(throughputs, limits, key_counts)
        .where(~already_paired.eqNullSafe(True))
        .select(PAIR_SCHEMA.names)
    )


class PairingJob(StreamingJob):
    """Base class for jobs that process distinct valid readings.

    Every candidate throughput and high limit is persisted, so it can be joined to a matching row
    that arrives in a later batch or after a restart.
    """

    def __init__(self, plant: Plant, store: Store) -> None:
        super().__init__(plant, store)
        self._halves = store.table("halves", PAIR_CANDIDATE_SCHEMA, by_day("ts"))

    def prepare(self, streaming_plant: Plant) -> DataFrame:
        return pair_candidates(streaming_plant)

    def pair_up(self, batch: DataFrame) -> DataFrame:
        """Persist a batch of pair candidates and return the new pairs it produces."""
        existing = scan_batch_time_range(self._halves, batch).withColumn(
            "was_known", F.lit(True)
        )
        self._halves.append(batch)
        candidates = existing.unionByName(batch.withColumn("was_known", F.lit(False)))
        skewed_keys = materialize_with_stats(find_skewed_keys(candidates, MILL_INSTANT))
        non_skewed = (
            candidates.join(skewed_keys.for_join, MILL_INSTANT, "left_anti")
            if skewed_keys.n_rows
            else candidates
        )
        # Partition by mill and timestamp so that deduplication and the join share one shuffle.
        pairs = new_pairs(
            repartition_by_size(non_skewed, candidates.count(), *MILL_INSTANT)
        )
        if skewed_keys.n_rows:
            pairs = pairs.union(
                new_pairs(
                    candidates.join(skewed_keys.for_join, MILL_INSTANT, "left_semi"),
                    skewed_keys.frame,
                )
            )
        return pairs


class ValidReadingsJob(PairingJob):
    """Stores each distinct valid reading as soon as both its throughput and high limit have arrived."""

    def __init__(self, plant: Plant, store: Store) -> None:
        super().__init__(plant, store)
        self._pairs = store.table("valid_readings", PAIR_SCHEMA, by_day("ts"))

    def absorb(self, batch: DataFrame) -> None:
        self._pairs.append(self.pair_up(batch))

    def read(self) -> DataFrame:
        return self._pairs.read()


class BaselineJob(PairingJob):
    """Maintains each mill's baseline and case over sliding windows that end at each bucket boundary.

    New pairs are appended as additive per-bucket totals. The affected day partitions are then
    recomputed from those totals, never from raw readings.
    """

    def __init__(self, plant: Plant, store: Store) -> None:
        super().__init__(plant, store)
        if plant.settings.baseline_minutes % plant.settings.bucket_minutes:
            raise ValueError(
                "a trailing baseline must be a whole number of buckets long"
            )
        self._buckets = store.table(
            "bucket_totals", BUCKET_SCHEMA, by_day("window_end")
        )
        self._baselines = store.table(
            "baselines", BASELINE_SCHEMA, by_day("window_end")
        )

    def absorb(self, batch: DataFrame) -> None:
        settings = self.plant.settings
        bucket = F.col("bucket")
        bucket_width = minutes(settings.bucket_minutes)
        window_ends = F.sequence(
            bucket + bucket_width,
            bucket + minutes(settings.baseline_minutes),
            bucket_width,
        )
        affected_days = self._buckets.append(
            self.pair_up(batch)
            .groupBy(
                "n_molino", period_start("ts", settings.bucket_minutes).alias("bucket")
            )
            .agg(
                F.count("*").alias("n_readings"),
                F.sum("value").alias("sum_tph"),
                F.sum("hl").alias("sum_hl"),
            )
            .withColumn("window_end", F.explode(window_ends))
        )
        baseline = F.avg("mean_tph")
        baseline_hl = F.avg("mean_hl")
        baselines = (
            self._buckets.read(affected_days)
            .groupBy(*WINDOW_KEY.names, bucket)
            .agg(
                mean_of("sum_tph").alias("mean_tph"), mean_of("sum_hl").alias("mean_hl")
            )
            .groupBy(WINDOW_KEY.names)
            .agg(
                F.count("*").alias("n_buckets"),
                baseline.alias("baseline"),
                baseline_hl.alias("baseline_hl"),
                classify_case(baseline, baseline_hl, settings.case_ratio).alias("caso"),
            )
        )
        self._baselines.replace(baselines, affected_days)

    def read(self) -> DataFrame:
        return self._baselines.read()


def stream_valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return throughput readings joined to the high limit at the same timestamp, regardless of arrival order."""
    return replay(ValidReadingsJob, Plant.from_folder(spark, data_dir))


def stream_trailing_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mill's trailing-hour baseline and case every 15 minutes, showing which mills have headroom."""
    return replay(BaselineJob, Plant.from_folder(spark, data_dir))
