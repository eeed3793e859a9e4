"""Propensity model for the probability that each mill acts on a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millgain.functions.clock import minutes, moment, period_start
from millgain.models.linear import LogisticModel, relative_change, categorical_feature
from millgain.models.split import first_test_time
from millgain.operators.joins import materialize_with_stats
from millgain.operators.schedule import distinct_runs, run_anchors
from millgain.operators.totals import plant_instant_totals
from millgain.sources.plant import Plant
from millgain.sources.workspace import new_temp_folder, materialize

# A run's load feature comes from the last complete clock-aligned period of this length before the run.
PERIOD_MINUTES = 15
MAX_LOAD_CHANGE = 0.25


def recent_load(plant: Plant) -> DataFrame:
    """Return the previous period's throughput relative to the high limit, per mill and ``period``."""
    period = period_start("ts", PERIOD_MINUTES) + minutes(PERIOD_MINUTES)
    load = relative_change(F.sum("sum_tph"), F.sum("sum_hl"), MAX_LOAD_CHANGE)
    return (
        plant_instant_totals(plant)
        .groupBy("n_molino", period.alias("period"))
        .agg(load.alias("load"))
    )


def predict_actions(plant: Plant, model_path: str) -> DataFrame:
    """Return the ``acted`` label and its predicted ``probability`` for each run and mill.

    The features are the mill, the shift of the day and the mill's recent headroom. All runs in a period
    share these features, so the model is fitted on counts and the training set does not grow with run frequency.
    """
    runs = materialize(distinct_runs(plant.runs))
    minute_of_day = F.hour("period") * 60 + F.minute("period")
    categorical_features = F.array(
        categorical_feature("mill", "n_molino"),
        categorical_feature(
            "shift", F.floor(minute_of_day / plant.settings.slot_minutes)
        ),
        categorical_feature("grinding", F.isnotnull("load")),
    )
    examples = (
        plant.mills.for_each_mill(runs)
        .join(run_anchors(plant), ["run_at", "n_molino"], "left")
        .withColumn("period", period_start("run_at", PERIOD_MINUTES))
        .join(
            materialize_with_stats(recent_load(plant)).for_join,
            ["n_molino", "period"],
            "left",
        )
        .withColumns(
            {
                "is_test": F.col("run_at") >= moment(first_test_time(runs, "run_at")),
                "acted": F.isnotnull("action_at"),
                "traits": categorical_features,
                "load": F.coalesce("load", F.lit(0.0)),
            }
        )
    )
    train_df = (
        examples.where(~F.col("is_test"))
        .groupBy("traits", "load", F.col("acted").cast("double").alias("label"))
        .agg(F.count("*").alias("weight"))
    )
    model = LogisticModel(model_path, ["load"])
    model.fit(materialize(train_df))
    return model.predict(examples).select(
        "run_at", "n_molino", "is_test", "acted", F.col("estimate").alias("probability")
    )


def action_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how likely each mill was to act on each run, to show when advice tends to be ignored."""
    plant = Plant.from_folder(spark, data_dir)
    return predict_actions(plant, new_temp_folder(spark, "propensity-model"))
