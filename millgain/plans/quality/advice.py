"""Validation of the advice that operators logged as applied against the sensor readings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millgain.functions.sql import alias_columns
from millgain.operators.joins import join_on_tag
from millgain.operators.readings import FEED, POWER, WATER, finite_readings
from millgain.operators.schedule import eligible_actions, lookup_mills
from millgain.operators.series import Chunks
from millgain.operators.windows import lookahead
from millgain.settings import MINUTES_PER_DAY
from millgain.sources.plant import Plant
from millgain.sources.shipping import ship_library
from millgain.sources.workspace import materialize

# Matches e.g. "subir alimentación: de 180 a 192.5 t/h". The accent may be a combining character.
NUMBER = r"([0-9]+(?:\.[0-9]+)?)"
SET_POINT = (
    rf"^[^:]*(alimentaci(?:ó|o[\u0301\u0341])n|agua|potencia): de {NUMBER} a {NUMBER} "
)

ADVICE_KEY = ["n_molino", "action_at", "tag", "from_value", "target_value"]
CHUNK_STATS_SCHEMA = "n_instants long, total double, reached_at timestamp_ntz"


def parse_set_point_changes(plant: Plant) -> DataFrame:
    """Parse distinct set point changes from eligible, applied actions, each with its signal's ``tag``."""
    applied = lookup_mills(
        eligible_actions(plant.actions).where("updated_at IS NOT NULL"), plant.mills
    )
    signal, from_value, target = (
        F.regexp_extract(F.lower("description"), SET_POINT, group)
        for group in (1, 2, 3)
    )
    suffix = (
        F.when(signal == "agua", WATER)
        .when(signal == "potencia", POWER)
        .otherwise(FEED)
    )
    tag = F.replace("tag", F.lit(FEED), suffix)
    changes = applied.select(
        "n_molino",
        "updated_at",
        tag,
        from_value.try_cast("double"),
        target.try_cast("double"),
    )
    return changes.toDF(*ADVICE_KEY).where("from_value <> target_value").distinct()


def range_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum each range from power-of-two blocks, so outliers outside it cannot cause precision loss."""
    totals = np.zeros(len(starts))
    positions = starts.copy()
    lengths = ends - starts
    width = 1
    while width <= lengths.max(initial=0):
        is_bit_set = lengths & width > 0
        totals[is_bit_set] += values[positions[is_bit_set]]
        positions[is_bit_set] += width
        values = values[:-width] + values[width:]
        width = 2 * width
    return totals


def first_at_least(
    values: np.ndarray, targets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the first index in each range with a value at or above its target, or the range's end.

    Uses binary lifting over a sparse table of maxima to skip blocks that stay below the target.
    """
    block_maxima = {1: values}
    while 2 * (width := max(block_maxima)) <= (ends - starts).max(initial=0):
        block_maxima[2 * width] = np.maximum(
            block_maxima[width][:-width], block_maxima[width][width:]
        )
    positions = starts.copy()
    for width in reversed(block_maxima):
        in_bounds = np.flatnonzero(positions + width <= ends)
        positions[
            in_bounds[block_maxima[width][positions[in_bounds]] < targets[in_bounds]]
        ] += width
    return positions


def _evaluate_advice_chunk(advice: pa.Table, points: pa.Table) -> pa.Table:
    """Compute partial aggregates over one signal chunk for each advice window that overlaps it."""
    points = points.sort_by("ts")
    times = points["ts"].to_numpy()
    values = points["value"].to_numpy()
    starts = np.searchsorted(times, advice["action_at"].to_numpy())
    ends = np.searchsorted(times, advice["closes_at"].to_numpy(), side="right")
    targets = advice["target_value"].to_numpy()
    increase_idx, decrease_idx = (
        first_at_least(sign * values, sign * targets, starts, ends) for sign in (1, -1)
    )
    reached_idx = np.where(
        targets > advice["from_value"].to_numpy(), increase_idx, decrease_idx
    )
    chunk_stats = {
        "n_instants": ends - starts,
        "total": range_sums(values, starts, ends),
        "reached_at": points["ts"].take(
            pa.array(reached_idx, mask=reached_idx == ends)
        ),
    }
    return pa.table({name: advice[name] for name in ADVICE_KEY} | chunk_stats)


def evaluate_advice_compliance(plant: Plant, window_minutes: int = 60) -> DataFrame:
    """Compute the signal's mean after each set point change and when it first reached the target.

    Changes come from ``parse_set_point_changes``. A point is the maximum finite, non-negative value at a
    timestamp. A range join of points to windows would scale with readings times actions, so each signal
    chunk is instead cogrouped with its advice once and each window is evaluated in logarithmic time.
    """
    advice = materialize(parse_set_point_changes(plant))
    window = lookahead("action_at", window_minutes)
    usable_readings = finite_readings(plant.readings).where("value >= 0")
    readings = join_on_tag(
        usable_readings, advice.select("tag").distinct(), "left_semi"
    )
    event_times = readings.select("tag", "ts").union(advice.select("tag", "action_at"))
    chunks = Chunks(event_times, ["tag"], MINUTES_PER_DAY)

    ship_library(plant.spark)
    windows = chunks.cover(advice, window).withColumn("closes_at", window.closes_at)
    cogrouped = windows.groupBy("chunk", "tag").cogroup(
        chunks.points(readings).groupBy("chunk", "tag")
    )
    chunk_stats = cogrouped.applyInArrow(
        _evaluate_advice_chunk,
        f"{advice.schema.toNullable().toDDL()}, {CHUNK_STATS_SCHEMA}",
    )
    return chunk_stats.groupBy(ADVICE_KEY).agg(
        *alias_columns(
            n_instants="sum(n_instants)",
            mean_value="try_divide(sum(total), sum(n_instants))",
            reached_at="min(reached_at)",
        )
    )


def advice_follow_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether and when each advised signal reached its target in the hour after the action."""
    return evaluate_advice_compliance(Plant.from_folder(spark, data_dir))
