"""Approximate statistics over the full history, using mergeable sketches for one scan and minimal shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millgain.functions.clock import month_of
from millgain.operators.readings import finite_readings
from millgain.sources.plant import Plant

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def monthly_quantiles(readings: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate ``QUANTILES`` per tag and month, as observed values within ``rank_error`` of the exact rank."""
    estimates = F.percentile_approx(
        "value", list(QUANTILES.values()), round(1 / rank_error)
    )
    quantile_cols = [
        F.col("estimates")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return (
        finite_readings(readings)
        .groupBy("tag", month_of("ts").alias("month_start"))
        .agg(F.count("*").alias("n_readings"), estimates.alias("estimates"))
        .select("tag", "month_start", "n_readings", *quantile_cols)
    )


def instants_per_tag(readings: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Count rows and estimate distinct timestamps per tag and month. A null month marks the tag's total.

    The standard error is about ``1.04 / sqrt(2 ** precision_bits)``: 0.8% by default.
    """
    monthly_sketches = (
        readings.dropna(subset=["tag", "ts"])
        .groupBy("tag", month_of("ts").alias("month"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64("ts"), precision_bits).alias("instants"),
        )
    )
    return (
        monthly_sketches.withColumn(
            "month_start", F.explode(F.array("month", F.lit(None)))
        )
        .groupBy("tag", "month_start")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("instants")).alias("approx_instants"),
        )
    )


def approx_signal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each signal's monthly quantiles, for reviewing thresholds and limits."""
    return monthly_quantiles(Plant.from_folder(spark, data_dir).readings)


def approx_tag_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct timestamps per signal across the main and late feeds."""
    plant = Plant.from_folder(spark, data_dir)
    return instants_per_tag(
        plant.readings.unionByName(plant.late_readings.drop("received_at"))
    )
