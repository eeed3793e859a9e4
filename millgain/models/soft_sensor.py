"""Estimate throughput from power and water, as a fallback when a mill's scale fails."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millgain.functions.clock import start_of_day
from millgain.functions.numbers import finite_or
from millgain.models.split import with_split
from millgain.operators.readings import FEED, POWER, WATER, mill_signals
from millgain.schemas import DOUBLE, LONG, build_schema
from millgain.sources.plant import Plant
from millgain.sources.store import Store
from millgain.sources.workspace import materialize

MODEL_SCHEMA = build_schema(
    n_molino=LONG, intercept=DOUBLE, per_power=DOUBLE, per_water=DOUBLE
)

# Power and water are collinear. A small ridge term on their variances keeps the system non-singular.
RIDGE = 1e-6


def _inputs() -> tuple[Column, Column]:
    """Return power and water clipped at zero. Negative values are sensor error codes or idle noise."""
    return F.greatest("power", F.lit(0.0)), F.greatest("water", F.lit(0.0))


class SoftSensor:
    """Per-mill linear regression of throughput on power and water, with coefficients stored in a table."""

    def __init__(self, store: Store) -> None:
        self.table = store.table("soft_sensor", MODEL_SCHEMA)

    def fit(self, train_df: DataFrame) -> None:
        """Fit all mills in a single aggregation, using the rows with a non-null ``actual_tph``."""
        (power, water), tph = _inputs(), F.col("actual_tph")
        var_power, var_water = (
            F.var_pop(signal) * (1 + RIDGE) + RIDGE for signal in (power, water)
        )
        cov_inputs = F.covar_pop(power, water)
        cov_power_tph = F.covar_pop(power, tph)
        cov_water_tph = F.covar_pop(water, tph)
        determinant = var_power * var_water - cov_inputs * cov_inputs
        power_coef = F.try_divide(
            cov_power_tph * var_water - cov_water_tph * cov_inputs, determinant
        )
        water_coef = F.try_divide(
            cov_water_tph * var_power - cov_power_tph * cov_inputs, determinant
        )
        intercept = F.avg(tph) - power_coef * F.avg(power) - water_coef * F.avg(water)
        self.table.replace(
            train_df.where(tph.isNotNull())
            .groupBy("n_molino")
            .agg(
                intercept.alias("intercept"),
                power_coef.alias("per_power"),
                water_coef.alias("per_water"),
            )
        )

    def estimate(self, signals: DataFrame) -> DataFrame:
        """Add ``estimated_tph``, which is null for mills without stored coefficients."""
        power, water = _inputs()
        prediction = (
            F.col("intercept") + F.col("per_power") * power + F.col("per_water") * water
        )
        estimate = F.when(
            F.isnotnull("intercept"), F.greatest(finite_or(prediction, 0.0), F.lit(0.0))
        )
        with_coefs = signals.join(self.table.read(), "n_molino", "left")
        return with_coefs.select(*signals.columns, estimate.alias("estimated_tph"))


def estimate_throughput(plant: Plant, store: Store) -> DataFrame:
    """Return actual and estimated throughput for each mill and timestamp with power and water readings."""
    signals = (
        mill_signals(plant, tph=FEED, power=POWER, water=WATER)
        .dropna(subset=["power", "water"])
        .withColumn("actual_tph", F.when(F.col("tph") >= 0, F.col("tph")))
        .drop("tph")
    )
    examples = with_split(
        materialize(signals).withColumn("day", start_of_day("ts")), "day"
    )
    sensor = SoftSensor(store)
    sensor.fit(examples.where(~F.col("is_test")))
    return sensor.estimate(examples).select(
        "n_molino", "ts", "is_test", "actual_tph", "estimated_tph"
    )


def throughput_soft_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each mill's throughput from its power and water readings."""
    plant = Plant.from_folder(spark, data_dir)
    return estimate_throughput(plant, Store.scratch(spark, "soft-sensor"))
