"""Streaming ingestion of sensor readings into the landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millgain.jobs.landing import Landing, defect
from millgain.operators.joins import find_skewed_keys, materialize_with_stats
from millgain.operators.merge import TASK, gather
from millgain.schemas import READINGS
from millgain.sources.plant import Plant
from millgain.sources.store import DAY, Store, Table
from millgain.streaming.job import StreamingJob
from millgain.streaming.lookups import scan_batch_time_range
from millgain.streaming.replay import replay


def append_new_readings(table: Table, readings: DataFrame) -> None:
    """Append the complete readings not already in the table, deduplicating in the same shuffle as the write."""
    key_cols = READINGS.names
    existing_df = scan_batch_time_range(table, readings).select(
        *key_cols, F.lit(False).alias("is_new")
    )
    # Duplicates shuffle to the same task, so deduplicate heavily repeated readings first to avoid skew.
    skewed_keys = materialize_with_stats(
        find_skewed_keys(readings, key_cols).select(key_cols)
    )
    if skewed_keys.n_rows:
        readings = readings.join(
            skewed_keys.for_join, key_cols, "left_anti"
        ).unionByName(skewed_keys.frame)
    combined_df = gather(
        table,
        readings.withColumn("is_new", F.lit(True)).unionByName(existing_df),
        *key_cols,
    )
    dedup_window = Window.partitionBy(DAY, *key_cols, TASK).orderBy("is_new")
    new_df = combined_df.withColumn("copy", F.row_number().over(dedup_window)).where(
        "copy = 1 AND is_new"
    )
    # Adding 0 normalizes -0.0 to 0.0, so the result does not depend on which arrived first.
    table.replace_gathered(
        new_df.withColumn("value", F.col("value") + 0.0), partitions=()
    )


class LandingJob(StreamingJob):
    """Stores each distinct complete reading once, no matter how late its duplicates arrive."""

    def __init__(self, plant: Plant, store: Store) -> None:
        super().__init__(plant, store)
        self.landing = Landing(store)

    def prepare(self, streaming_plant: Plant) -> DataFrame:
        return streaming_plant.readings.withColumn("status", defect())

    def absorb(self, batch_df: DataFrame) -> None:
        append_new_readings(
            self.landing.readings, batch_df.where("status IS NULL").drop("status")
        )
        self.landing.quarantine.append(batch_df.where("status IS NOT NULL"))

    def read(self) -> DataFrame:
        return self.landing.readings.read()


def stream_land_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the sensor feed into daily partitions and return the deduplicated readings."""
    return replay(LandingJob, Plant.from_folder(spark, data_dir))
