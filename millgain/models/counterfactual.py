"""Estimate a mill's counterfactual throughput without an action, and the gain attributable to that action.

Mills that did not act on a run (idle mills) serve as controls. Runs are so frequent, however, that few
mills are truly idle: most have just acted on another run or are about to. These mills are not excluded.
Instead, each window's exposure to other actions is measured for both idle and acting mills, so the
model learns that effect and adjusts for it in both groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millgain.functions.clock import (
    minutes,
    period_start,
    seconds_between,
    clock_resolution,
)
from millgain.functions.sql import alias_columns
from millgain.models.gain import (
    MAX_CHANGE,
    RECENT_MINUTES,
    STATE_FEATURES,
    build_state_features,
)
from millgain.models.linear import RidgeModel, relative_change, categorical_feature
from millgain.models.split import with_split
from millgain.operators.overlaps import overlapping_gain_cells
from millgain.operators.schedule import distinct_runs, first_action, run_anchors
from millgain.operators.scoring import BASELINE, RESPONSE, gain_spans
from millgain.operators.series import Chunks, accumulate
from millgain.settings import MINUTES_PER_DAY, Settings
from millgain.sources.plant import Plant
from millgain.sources.workspace import new_temp_folder, materialize

RUN_KEY = ["run_at", "n_molino"]

# An action's effect is a step function of its age, with these breakpoints in minutes. It is constant after the last.
EFFECT_STEPS = (0, 15, 30, 60, 90, 120, 180, 240)
EXPOSURES = [f"exposure_{age}" for age in EFFECT_STEPS]


def _with_idle_mills(plant: Plant, actions: DataFrame) -> DataFrame:
    """Return one row per mill for each run with an action. Idle mills get the run's median action time."""
    matched_actions = actions.join(distinct_runs(plant.runs), "run_at", "left_semi")
    mill_runs = plant.mills.for_each_mill(matched_actions.select("run_at").distinct())
    candidates = matched_actions.withColumnRenamed(
        "action_at", "updated_at"
    ).unionByName(mill_runs, allowMissingColumns=True)
    median_delay = F.median(seconds_between("run_at", "action_at")).over(
        Window.partitionBy("run_at")
    )
    median_action_at = F.col("run_at") + clock_resolution() * (median_delay * 1e6)
    return first_action(candidates.repartition("run_at"), *RUN_KEY).withColumns(
        {
            "acted": F.isnotnull("action_at"),
            "action_at": F.coalesce("action_at", median_action_at),
        }
    )


def exposures_to_other_runs(
    anchors: DataFrame, actions: DataFrame, settings: Settings
) -> DataFrame:
    """Compute each anchor's ``EXPOSURES`` to the same mill's actions on other runs.

    For each age threshold, an action contributes the fraction of the response window in which it is at least
    that old, minus the corresponding fraction of the baseline window. The total time that actions overlap a
    window equals the increase in their summed age across it. Cumulative sums give that age exactly at any
    timestamp, which avoids joining anchors to actions. There are fewer actions than window boundaries, so
    the actions are the side exploded by age threshold.
    """
    spans = gain_spans(settings)
    # The common denominator is the product of both window lengths, so each is weighted by the other's length.
    factors = {
        RESPONSE: settings.baseline_minutes,
        BASELINE: -settings.response_minutes,
    }
    boundaries = [
        F.struct(boundary.alias("ts"), F.lit(sign * factor).alias("factor"))
        for phase, factor in factors.items()
        for boundary, sign in zip(spans[phase], (-1, 1), strict=True)
    ]
    own_action_at = F.when(F.col("acted"), F.col("action_at")).alias("own_at")
    boundary_rows = anchors.select(
        *RUN_KEY, own_action_at, F.inline(F.array(*boundaries))
    )
    seconds_sql = "CAST({} - TIMESTAMP_NTZ '2000-01-01' AS DECIMAL(18, 6))".format
    exploded_actions = actions.withColumn("age", F.explode(F.lit(list(EFFECT_STEPS))))
    terms = {
        f"{name}_{age}": f"if(age = {age}, {term}, NULL)"
        for age in EFFECT_STEPS
        for name, term in (("n_actions", "1L"), ("seconds", seconds_sql("ts")))
    }
    events = exploded_actions.withColumn(
        "ts", F.col("action_at") + minutes(1) * F.col("age")
    )
    timeline = boundary_rows.unionByName(
        events.select("n_molino", "ts", *alias_columns(**terms)),
        allowMissingColumns=True,
    )
    # Daily chunks keep most anchors' boundaries in a single task, allowing partial aggregation before the shuffle.
    chunks = Chunks(timeline, ["n_molino"], MINUTES_PER_DAY)
    aggregations = {name: F.sum(name) for name in terms}
    running_totals = accumulate(
        chunks.assign(timeline),
        ["n_molino"],
        F.isnotnull("factor"),
        aggregations,
        n_rows=chunks.n_rows,
    )

    def other_actions_age_sql(age: int) -> str:
        total_age = f"CAST(n_actions_{age} AS DECIMAL(12, 0)) * {seconds_sql('ts')} - CAST(seconds_{age} AS DECIMAL(30, 6))"
        return f"(zeroifnull({total_age}) - greatest({seconds_sql('ts')} - {seconds_sql('own_at')} - {60 * age}, 0))"

    denominator = 60 * settings.baseline_minutes * settings.response_minutes
    exposure_cols = [
        F.expr(
            f"double(sum(factor * {other_actions_age_sql(age)})) / {denominator} AS {name}"
        )
        for age, name in zip(EFFECT_STEPS, EXPOSURES, strict=True)
    ]
    return running_totals.groupBy(RUN_KEY).agg(*exposure_cols)


def _predict_counterfactual_change(examples: DataFrame, model_path: str) -> DataFrame:
    """Add ``estimate``, the predicted relative change had the mill not acted on that run.

    The first-stage model uses only the mill's own features. Its mean residual over the run's other idle
    mills is the plant-wide effect, ``swing``, which the second-stage model uses as an additional feature.
    """
    is_idle = ~F.col("acted")
    numeric_cols = [*STATE_FEATURES, *EXPOSURES]
    first_stage = RidgeModel(f"{model_path}/alone", numeric_cols)
    first_stage.fit(examples.where(is_idle & ~F.col("is_test")))

    run_window = Window.partitionBy("run_at")
    idle_indicator = is_idle.cast("int")
    residual = F.when(is_idle, F.col("label") - F.col("estimate")).otherwise(0.0)
    plant_effect = F.try_divide(
        F.sum(residual).over(run_window) - residual,
        F.sum(idle_indicator).over(run_window) - idle_indicator,
    )
    with_plant_effect = materialize(
        first_stage.predict(examples)
        .withColumn("swing", F.coalesce(plant_effect, F.lit(0.0)))
        .drop("estimate")
    )
    second_stage = RidgeModel(f"{model_path}/together", [*numeric_cols, "swing"])
    second_stage.fit(with_plant_effect.where(is_idle & ~F.col("is_test")))
    return second_stage.predict(with_plant_effect)


def estimate_counterfactual_gains(
    plant: Plant, model_path: str, coverage: float = 0.9
) -> DataFrame:
    """Estimate each mill's gain over its counterfactual throughput for every run it acted on.

    The models are trained on idle mills from earlier runs. Residuals on idle mills from later runs
    calibrate a prediction interval for the true gain at the target ``coverage``. ``gain`` is in tonnes
    over the response window; ``reported_gain`` uses the report's formula. Estimates are null if the
    training set has no idle mills, and the interval is null if the test set has none.
    """
    settings = plant.settings
    actions = materialize(run_anchors(plant))
    anchors = materialize(_with_idle_mills(plant, actions))
    examples = (
        build_state_features(
            overlapping_gain_cells(plant, anchors, recent=RECENT_MINUTES),
            anchors.columns,
            settings,
        )
        .join(exposures_to_other_runs(anchors, actions, settings), RUN_KEY)
        .withColumn("label", relative_change("response_tph", "baseline", MAX_CHANGE))
        .withColumn("traits", F.array(categorical_feature("mill", "n_molino")))
    )
    scored = _predict_counterfactual_change(
        with_split(materialize(examples), "run_at"), model_path
    ).withColumn("counterfactual_tph", F.col("baseline") * (1 + F.col("estimate")))

    uplift_tph = F.col("response_tph") - F.col("counterfactual_tph")
    quantile_levels = [(1 - coverage) / 2, (1 + coverage) / 2]
    error_quantiles = F.percentile_approx(
        F.try_divide(uplift_tph, "baseline"), quantile_levels
    )
    low_error, high_error = scored.where("is_test AND NOT acted").agg(
        error_quantiles
    ).first()[0] or (None, None)
    response_hours = settings.response_minutes / 60
    return scored.where("acted").select(
        period_start("run_at", settings.slot_minutes).alias("slot"),
        *RUN_KEY,
        "action_at",
        "baseline",
        "response_tph",
        "counterfactual_tph",
        F.col("gain").alias("reported_gain"),
        (uplift_tph * response_hours).alias("gain"),
        ((uplift_tph - F.col("baseline") * F.lit(high_error)) * response_hours).alias(
            "gain_low"
        ),
        ((uplift_tph - F.col("baseline") * F.lit(low_error)) * response_hours).alias(
            "gain_high"
        ),
    )


def counterfactual_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each action's gain over the modelled counterfactual, with a 90% prediction interval."""
    plant = Plant.from_folder(spark, data_dir)
    return estimate_counterfactual_gains(
        plant, new_temp_folder(spark, "counterfactual-model")
    )
