"""Load raw readings into a table partitioned by day, and quarantine invalid rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millgain import schemas
from millgain.functions.clock import day_of
from millgain.functions.numbers import is_present
from millgain.operators.catalog import ROLE_COLUMNS
from millgain.operators.joins import join_on_tag
from millgain.sources.plant import Plant
from millgain.sources.store import Store, by_day

ACCEPTED = "accepted"
QUARANTINE_SCHEMA = schemas.build_schema(schemas.READINGS, status=schemas.TEXT)


def defect() -> Column:
    """Return the rejection reason for a reading's first missing field, or null if it is complete."""
    return (
        F.when(F.col("ts").isNull(), "no_time")
        .when(F.col("tag").isNull() | (F.col("tag") == ""), "no_tag")
        .when(~is_present("value"), "no_value")
    )


def with_status(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add a ``status`` column: the missing-field reason if any, otherwise ``unknown_tag`` or ``accepted``."""
    known_tags = catalog.select(
        F.explode(F.array(*ROLE_COLUMNS.values())).alias("tag")
    ).distinct()
    joined = join_on_tag(
        readings, known_tags.withColumn("listing", F.lit(ACCEPTED)), "left"
    )
    status = F.coalesce(defect(), "listing", F.lit("unknown_tag"))
    return joined.select(*schemas.READINGS.names, status.alias("status"))


class Landing:
    """The landing and quarantine tables for raw readings."""

    def __init__(self, store: Store) -> None:
        self.store = store
        self.readings = store.table("readings", schemas.READINGS, by_day("ts"))
        self.quarantine = store.table("rejected_readings", QUARANTINE_SCHEMA)

    def load(self, readings: DataFrame, catalog: DataFrame, delivery: str) -> None:
        """Load a delivery unless one with the same name was already loaded. Rows are not deduplicated."""
        with self.store.publishing():
            if self.store.claim(f"landed:{delivery}"):
                classified = with_status(
                    schemas.conform_to_schema(readings, schemas.READINGS, delivery),
                    catalog,
                )
                self.readings.append(classified.where(F.col("status") == ACCEPTED))
                self.quarantine.append(classified.where(F.col("status") != ACCEPTED))

    def tally(self) -> DataFrame:
        """Count stored rows and distinct tags per day and status."""
        accepted = self.readings.read().withColumn("status", F.lit(ACCEPTED))
        return (
            accepted.unionByName(self.quarantine.read())
            .groupBy(day_of("ts").alias("reading_date"), "status")
            .agg(F.count("*").alias("n_rows"), F.count_distinct("tag").alias("n_tags"))
        )


def land_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a plant's readings and return daily counts of accepted and quarantined rows."""
    plant = Plant.from_folder(spark, data_dir)
    landing = Landing(Store.scratch(spark, "landing"))
    landing.load(plant.readings, plant.catalog, delivery=str(data_dir))
    return landing.tally()
