"""Archive old readings, keeping those needed to recompute the report in the live table."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millgain.functions.clock import day_of, moment
from millgain.jobs.refresh import scheduled_start
from millgain.operators.catalog import mill_catalog
from millgain.operators.joins import materialize_with_stats
from millgain.operators.schedule import slot_anchors
from millgain.operators.scoring import gain_spans
from millgain.operators.windows import Windows
from millgain.schemas import READINGS
from millgain.sources.plant import Plant
from millgain.sources.store import NULL_PARTITION, Store, by_day


def get_retained_windows(plant: Plant) -> Windows:
    """Return the windows the report depends on, keyed by ``tag``, for each mill's throughput and all its limits."""
    limit_tags_df = mill_catalog(plant).select(
        "n_molino", F.explode(F.array("tagll", "taghl")).alias("tag")
    )
    tags_df = (
        plant.mills.to_frame(plant.spark)
        .select("n_molino", "tag")
        .union(limit_tags_df)
        .dropna()
        .distinct()
    )
    anchors_df = slot_anchors(plant).join(
        materialize_with_stats(tags_df).for_join, "n_molino"
    )
    return Windows(
        anchors_df.select("tag", "run_at", "action_at"),
        "tag",
        **gain_spans(plant.settings),
    )


class ReadingTiers:
    """The ``live`` and ``archive`` readings tables of a store, both partitioned by day."""

    def __init__(self, store: Store) -> None:
        self.store = store
        self.live = store.table("readings", READINGS, by_day("ts"))
        self.archive = store.table("archived_readings", READINGS, by_day("ts"))

    def archive_old(self, plant: Plant) -> list[str]:
        """Archive readings no longer needed for any refresh or gain, and return the affected day partitions.

        A reading is archived if it predates the scheduled refresh's first baseline and is outside every window
        from ``get_retained_windows``. Both tables are updated in one atomic commit, so an interrupted job
        cannot lose or duplicate rows. Only the affected partitions are rewritten.
        """
        start = scheduled_start(plant)
        if start is None:
            return []
        cutoff = start - timedelta(minutes=plant.settings.baseline_minutes)
        is_old = F.col("ts") < moment(cutoff)
        retained_windows = get_retained_windows(plant)
        old_days = [
            day
            for day in self.live.partitions
            if day != NULL_PARTITION and day <= cutoff.isoformat()
        ]
        with self.store.publishing():
            if days := self.archive.append(
                retained_windows.exclude(self.live.read(old_days).where(is_old))
            ):
                live_df = self.live.read(days)
                self.live.replace(
                    retained_windows.restrict(live_df.where(is_old)).union(
                        live_df.where(~is_old)
                    ),
                    days,
                )
        return days

    def inventory(self) -> DataFrame:
        """Return the row count and timestamp range per tier, date and tag."""
        live_df = self.live.read().withColumn("tier", F.lit("live"))
        combined_df = live_df.union(
            self.archive.read().withColumn("tier", F.lit("archive"))
        )
        return combined_df.groupBy(
            "tier", day_of("ts").alias("reading_date"), "tag"
        ).agg(
            F.count("*").alias("n_rows"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )


def archive_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive old readings and return a summary of the live and archive tiers per date and tag."""
    plant = Plant.from_folder(spark, data_dir)
    tiers = ReadingTiers(Store.scratch(spark, "readings"))
    tiers.live.append(plant.readings)
    tiers.archive_old(plant)
    return tiers.inventory()
