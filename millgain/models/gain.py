"""Predict the gain from an action before it is taken."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millgain.models.linear import (
    RidgeModel,
    to_absolute_units,
    relative_change,
    categorical_feature,
)
from millgain.models.split import with_split
from millgain.operators.joins import materialize_with_stats
from millgain.operators.schedule import ANCHOR_COLUMNS, slot_anchors
from millgain.operators.scoring import (
    GAIN_KEY,
    RESPONSE,
    cell_totals,
    gain_cell_minutes,
    gain_spans,
    in_phase,
    reading_weighted_mean,
    score_cells,
)
from millgain.operators.totals import plant_instant_totals
from millgain.operators.windows import Windows, lookback
from millgain.plans.summaries.gains import attribute_gains_to_advice
from millgain.settings import Settings
from millgain.sources.plant import Plant
from millgain.sources.workspace import new_temp_folder, materialize

RECENT, RECENT_MINUTES = "recent", 15

# Features available at the time of the run: the mill's load relative to its limit, and its throughput trend.
STATE_FEATURES = ("load", "momentum")

# Changes beyond this fraction of the baseline are spikes or stoppages, so they are clipped for training.
MAX_CHANGE = 0.25


def build_state_features(
    cells: DataFrame, keys: Sequence[str], settings: Settings
) -> DataFrame:
    """Compute each anchor's gain, ``STATE_FEATURES`` and mean ``response_tph`` from its gain and ``RECENT`` cells."""
    anchor_window = Window.partitionBy(*keys)
    means = {
        f"{phase}_tph": reading_weighted_mean(phase, anchor_window)
        for phase in (RECENT, RESPONSE)
    }
    return score_cells(
        cells.withColumns(means).where(~in_phase(RECENT)), [*keys, *means], settings
    ).withColumns(
        {
            "load": relative_change("baseline", "baseline_hl", MAX_CHANGE),
            "momentum": relative_change("recent_tph", "baseline", MAX_CHANGE / 4),
        }
    )


def predict_gains(plant: Plant, model_path: str) -> DataFrame:
    """Return actual gains with predictions based on the mill's state and all advice types it followed.

    The target is relative to the baseline, so mills of different sizes can be pooled. Mill ID is not a
    feature because it only increased error on the last quarter of the training slots.
    """
    settings = plant.settings
    windows = Windows(
        slot_anchors(plant),
        **gain_spans(settings),
        recent=lookback("run_at", RECENT_MINUTES),
    )
    cells = cell_totals(
        plant_instant_totals(plant, windows), windows, gain_cell_minutes(settings)
    )
    gains = materialize_with_stats(
        build_state_features(cells, ANCHOR_COLUMNS, settings)
    )
    advice_features = F.sort_array(
        F.collect_set(categorical_feature("advice", "advice"))
    )
    examples = (
        attribute_gains_to_advice(gains, plant.actions)
        .groupBy(*GAIN_KEY, "baseline", "gain", *STATE_FEATURES)
        .agg(advice_features.alias("traits"))
        .withColumn(
            "label",
            relative_change(F.col("baseline") + F.col("gain"), "baseline", MAX_CHANGE),
        )
    )
    examples = with_split(materialize(examples), "slot")
    model = RidgeModel(model_path, STATE_FEATURES, penalty=0.005)
    model.fit(examples.where(~F.col("is_test")))
    predicted = to_absolute_units(F.col("estimate"), F.col("baseline"))
    return model.predict(examples).select(
        *GAIN_KEY, "is_test", "gain", predicted.alias("predicted_gain")
    )


def gain_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each actual gain with its prediction from data available before the action."""
    return predict_gains(
        Plant.from_folder(spark, data_dir), new_temp_folder(spark, "gain-model")
    )
