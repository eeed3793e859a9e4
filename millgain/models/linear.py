"""Regularized MLlib linear models, persisted to a folder between training and scoring.

Each row has a ``traits`` array of categorical features (such as mill or advice type), numeric
feature columns and, for training, a ``label``. Categories not seen during training are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millgain.functions.numbers import finite_or, is_present
from millgain.sources.folder import Folder

# Give every category a coefficient; CountVectorizer's default vocabulary size would drop rare ones.
NUM_HASH_FEATURES = 2**31 - 1

# Use the single-pass normal equation solver up to this many features, and L-BFGS above it.
ONE_PASS_FEATURES = 1_024

# Iterative solvers run until convergence. Reaching this iteration limit is an error.
MAX_STEPS = 10_000


class ConvergenceError(RuntimeError):
    """Raised when training reaches the iteration limit without converging."""


def categorical_feature(name: str, value: Column | str) -> Column:
    """Build a categorical feature for the ``traits`` array, such as ``mill=3``."""
    return F.concat_ws("=", F.lit(name), value)


def relative_change(value: Column | str, base: Column | str, limit: float) -> Column:
    """Return ``value / base - 1``, clipped to ``[-limit, limit]`` so outliers cannot dominate; 0 if undefined."""
    change = F.try_divide(value, base) - 1
    clipped = F.greatest(F.lit(-limit), F.least(change, F.lit(limit)))
    return F.when(is_present(change), clipped).otherwise(0.0)


@dataclass(frozen=True)
class RidgeModel:
    """Ridge regression on categorical ``traits`` and the numeric columns in ``numbers``, saved at ``path``."""

    path: str
    numbers: Sequence[str]
    penalty: float = 0.001

    def fit(self, training_data: DataFrame) -> None:
        """Fit and save the model, unless the training data is empty. The path must not already exist.

        Raises:
            ConvergenceError: If the solver does not converge. No model is saved in that case.
        """
        if training_data.isEmpty():
            return
        vectorizer = CountVectorizer(
            inputCol="traits", outputCol="known_traits", vocabSize=NUM_HASH_FEATURES
        )
        vectorizer_model = vectorizer.fit(training_data)
        stages = [
            vectorizer_model,
            VectorAssembler(
                inputCols=[*self.numbers, "known_traits"], outputCol="features"
            ),
            self._estimator(len(self.numbers) + len(vectorizer_model.vocabulary)),
        ]
        pipeline_model = Pipeline(stages=stages).fit(training_data)
        if pipeline_model.stages[-1].summary.totalIterations >= MAX_STEPS:
            raise ConvergenceError(
                f"the model for {self.path} has not converged in {MAX_STEPS} steps"
            )
        pipeline_model.save(self.path)

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add the saved model's prediction as ``estimate``, which is null if no model has been saved."""
        if not Folder(examples.sparkSession, self.path).names():
            return examples.withColumn("estimate", F.lit(None).cast("double"))
        scored = PipelineModel.load(self.path).transform(examples)
        return scored.select(*examples.columns, self._estimate().alias("estimate"))

    def _estimator(self, n_features: int) -> Estimator:
        solver = "normal" if n_features <= ONE_PASS_FEATURES else "l-bfgs"
        return LinearRegression(
            solver=solver, regParam=self.penalty, maxIter=MAX_STEPS, tol=1e-12
        )

    def _estimate(self) -> Column:
        return F.col("prediction")


class LogisticModel(RidgeModel):
    """Logistic regression whose ``estimate`` is a probability. Training requires a ``weight`` column."""

    def _estimator(self, n_features: int) -> Estimator:
        return LogisticRegression(
            family="binomial",
            regParam=self.penalty,
            weightCol="weight",
            maxIter=MAX_STEPS,
            tol=1e-4,
        )

    def _estimate(self) -> Column:
        return vector_to_array("probability")[1]


def to_absolute_units(estimate: Column, scale: Column) -> Column:
    """Multiply a relative estimate by its scale, treating a non-finite scale from a faulty sensor as 0."""
    return estimate * finite_or(scale, 0.0)
