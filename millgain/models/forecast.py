"""Forecast each mill's mean throughput for the next hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millgain.functions.clock import period_start, seconds_between
from millgain.models.linear import (
    RidgeModel,
    to_absolute_units,
    relative_change,
    categorical_feature,
)
from millgain.models.split import with_split
from millgain.operators.totals import plant_instant_totals, mean_of, sum_totals
from millgain.sources.plant import Plant
from millgain.sources.workspace import new_temp_folder, materialize

CLOSING_MINUTES = 5
MAX_CHANGE = 0.25

# All features are relative to the mill's previous hourly mean: throughput at the end of that hour,
# rolling means over the last 24 and 168 hours with readings, and the high limit.
FEATURES = ("closing", "day", "week", "limit")


def build_hourly_features(plant: Plant) -> DataFrame:
    """Build hourly ``FEATURES`` from earlier hours only, dropping each mill's first hour."""
    hourly = (
        plant_instant_totals(plant)
        .groupBy("n_molino", period_start("ts", CLOSING_MINUTES).alias("cell"))
        .agg(*sum_totals())
        .groupBy("n_molino", period_start("cell", 60).alias("hour_start"))
        .agg(
            mean_of("sum_tph").alias("actual_tph"),
            mean_of("sum_hl").alias("hl"),
            F.max_by(F.col("sum_tph") / F.col("n_readings"), "cell").alias(
                "closing_tph"
            ),
        )
    )
    mill_window = Window.partitionBy("n_molino").orderBy("hour_start")
    lagged = hourly.select(
        "n_molino",
        "hour_start",
        "actual_tph",
        F.lag("actual_tph").over(mill_window).alias("previous_tph"),
        F.lag("hour_start").over(mill_window).alias("previous_hour"),
        F.lag("closing_tph").over(mill_window).alias("closing"),
        F.avg("actual_tph").over(mill_window.rowsBetween(-24, -1)).alias("day"),
        F.avg("actual_tph").over(mill_window.rowsBetween(-168, -1)).alias("week"),
        F.lag("hl").over(mill_window).alias("limit"),
    ).where(F.isnotnull("previous_hour"))

    features = {
        name: relative_change(name, "previous_tph", MAX_CHANGE) for name in FEATURES
    }
    # End-of-hour throughput is based on few readings and goes stale, so clip it tighter and decay it with age.
    hours_ago = seconds_between("previous_hour", "hour_start") / 3600
    features["closing"] = (
        relative_change("closing", "previous_tph", MAX_CHANGE / 3) / hours_ago
    )
    return lagged.withColumns(
        {
            **features,
            "traits": F.array(categorical_feature("mill", "n_molino")),
            "label": relative_change("actual_tph", "previous_tph", MAX_CHANGE),
        }
    )


def forecast_hours(plant: Plant, model_path: str) -> DataFrame:
    """Return each hour's mean throughput, the previous hour's mean, and the one-hour-ahead forecast."""
    examples = with_split(materialize(build_hourly_features(plant)), "hour_start")
    model = RidgeModel(model_path, FEATURES)
    model.fit(examples.where(~F.col("is_test")))
    forecast = to_absolute_units(1 + F.col("estimate"), F.col("previous_tph"))
    return model.predict(examples).select(
        "n_molino",
        "hour_start",
        "is_test",
        "actual_tph",
        "previous_tph",
        forecast.alias("forecast_tph"),
    )


def throughput_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mill's actual hourly throughput and its forecast from readings before that hour."""
    return forecast_hours(
        Plant.from_folder(spark, data_dir), new_temp_folder(spark, "forecast-model")
    )
