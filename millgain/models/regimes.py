"""Operating regime clustering: a learned counterpart to the fixed rule that separates the two cases."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millgain.functions.clock import period_start
from millgain.functions.numbers import finite_or
from millgain.models.clustering import fit_kmeans, nearest_centre
from millgain.operators.pairs import distinct_valid_readings
from millgain.operators.readings import POWER, mill_signals
from millgain.sources.folder import Folder
from millgain.sources.plant import Plant
from millgain.sources.workspace import new_temp_folder, materialize

FEATURES = ("load_ratio", "kwh_per_tonne")
MODEL_FILE = "regimes.json"

# A standard deviation below this fraction of the feature's mean is only rounding error.
MIN_RELATIVE_STDDEV = 1e-14


def build_regime_features(plant: Plant) -> DataFrame:
    """Compute ``FEATURES`` per mill and hour from valid readings that have power and a positive high limit."""
    return (
        distinct_valid_readings(plant)
        .where(F.col("hl") > 0)
        .join(mill_signals(plant, power=POWER), ["ts", "n_molino"])
        .groupBy("n_molino", period_start("ts", 60).alias("hour_start"))
        .agg(
            (F.sum("value") / F.sum("hl")).alias("load_ratio"),
            F.try_divide(F.sum("power"), F.sum("value")).alias("kwh_per_tonne"),
        )
    )


def _standardized(scaling: Mapping[str, list[float | None]]) -> list[Column]:
    """Scale the features to zero mean and unit variance. Constant features and non-finite values become 0."""

    def standardize(name: str, mean: float | None, stddev: float | None) -> Column:
        if mean is None or stddev <= MIN_RELATIVE_STDDEV * abs(mean):
            return F.lit(0.0)
        return finite_or((F.col(name) - mean) / stddev, 0.0)

    return [standardize(name, *scaling[name]) for name in FEATURES]


class Regimes:
    """K-means regime model whose feature scaling and cluster centres are persisted in a folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def fit(self, hourly_df: DataFrame, n_regimes: int = 3, seed: int = 0) -> None:
        """Fit one set of regimes across all mills. ``hourly_df`` is scanned several times."""
        finite_cols = [finite_or(F.col(name), None) for name in FEATURES]
        stats = hourly_df.select(
            [F.array(F.avg(col), F.stddev_pop(col)) for col in finite_cols]
        )
        scaling = dict(zip(FEATURES, stats.first()))
        centres = fit_kmeans(hourly_df, _standardized(scaling), n_regimes, seed)
        self._folder.write_new_json(
            MODEL_FILE, {"scaling": scaling, "centres": centres.tolist()}
        )

    def assign(self, hourly_df: DataFrame) -> DataFrame:
        """Add each row's nearest ``regime``, numbered from 1 by ascending load."""
        model = self._folder.read_json(MODEL_FILE)
        if not model["centres"]:
            return hourly_df.withColumn("regime", F.lit(None).cast("int"))
        cluster_index = nearest_centre(
            _standardized(model["scaling"]), np.array(model["centres"])
        )
        return hourly_df.withColumn("regime", cluster_index + 1)


def operating_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hourly mill data into three regimes by load and energy use per tonne."""
    hourly_df = materialize(build_regime_features(Plant.from_folder(spark, data_dir)))
    model = Regimes(spark, new_temp_folder(spark, "regimes"))
    model.fit(hourly_df)
    return model.assign(hourly_df)
