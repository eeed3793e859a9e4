"""Cleaning stages that turn raw sensor rows into the throughput readings used by the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millgain.operators import readings
from millgain.operators.alignment import align_limits
from millgain.operators.catalog import mill_catalog
from millgain.sources.plant import Plant


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw sensor readings, validated against their declared schema."""
    return Plant.from_folder(spark, data_dir).readings


def attach_tag_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich readings of catalogued signals with their equipment code and limit tags."""
    plant = Plant.from_folder(spark, data_dir)
    enriched = readings.attach_tag_metadata(plant.readings, plant.catalog)
    return enriched.select("tag", "ts", "value", "tagll", "taghl", "related_equipment")


def aligned_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings of catalogued signals with the limits logged at the same timestamp."""
    plant = Plant.from_folder(spark, data_dir)
    aligned = align_limits(plant.readings, plant.catalog)
    return aligned.select("tag", "ts", "related_equipment", "value", "ll", "hl")


def mask_low_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mill throughput readings, with the value set to null where the mill was not grinding."""
    plant = Plant.from_folder(spark, data_dir)
    enriched = readings.attach_tag_metadata(plant.readings, mill_catalog(plant))
    masked = readings.mask_low_readings(enriched, plant.settings.thresholds)
    return masked.select("n_molino", "ts", "related_equipment", "value")


def valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return throughput readings taken while a mill was grinding, each with its high limit."""
    return readings.valid_readings(Plant.from_folder(spark, data_dir))
