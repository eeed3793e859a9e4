"""Store downsampled summaries of every signal, so long-range trend queries need not scan raw readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millgain.functions.clock import block_start, common_bucket_minutes, period_start
from millgain.operators.readings import finite_readings
from millgain.schemas import DOUBLE, INT, LONG, TEXT, TIME, build_schema
from millgain.sources.plant import Plant
from millgain.sources.store import Partitioning, Store, Table

# Quarter-hour, slot and day.
WIDTHS_MINUTES = (15, 240, 1440)

SUMMARY_SCHEMA = build_schema(
    tag=TEXT,
    width_minutes=INT,
    period_start=TIME,
    n_readings=LONG,
    mean_value=DOUBLE,
    min_value=DOUBLE,
    max_value=DOUBLE,
    open_value=DOUBLE,
    close_value=DOUBLE,
)


def summarize_readings(
    readings: DataFrame, widths: Sequence[int] = WIDTHS_MINUTES
) -> DataFrame:
    """Compute the count, mean, min, max, first and last value per tag and period, for each width.

    Readings are aggregated once into the finest time buckets, which are then rolled up to every width.
    Ties on the first or last timestamp are broken by largest value.
    """
    ts, value = F.col("ts"), F.col("value")
    bucket_start = period_start("ts", common_bucket_minutes(*widths))
    bucket_stats = (
        finite_readings(readings)
        .groupBy(bucket_start.alias("cell"), "tag")
        .agg(
            F.count("*").alias("n_readings"),
            F.sum(value).alias("total"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.min(F.struct(ts, (-value).alias("negated"))).alias("opening"),
            F.max(F.struct(ts, value)).alias("closing"),
        )
    )
    period = block_start("cell", "date(cell)", "width_minutes")
    return (
        bucket_stats.withColumn("width_minutes", F.explode(F.lit(list(widths))))
        .groupBy(period.alias("period_start"), "width_minutes", "tag")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            (F.sum("total") / F.sum("n_readings")).alias("mean_value"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            (-F.min("opening")["negated"]).alias("open_value"),
            F.max("closing")["value"].alias("close_value"),
        )
        .select(SUMMARY_SCHEMA.names)
    )


def get_summary_table(store: Store) -> Table:
    """Return the summary table, partitioned by width: ``read(["240"])`` returns the per-slot summaries."""
    by_width = Partitioning(
        "width",
        "width_minutes",
        order=("period_start",),
        spread=("date(period_start)",),
    )
    return store.table("summaries", SUMMARY_SCHEMA, by_width)


def downsample_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return quarter-hour, slot and daily summaries of every signal in a plant."""
    table = get_summary_table(Store.scratch(spark, "summaries"))
    table.replace(summarize_readings(Plant.from_folder(spark, data_dir).readings))
    return table.read()
