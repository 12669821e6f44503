"""Linear and logistic models, fitted with MLlib, saved as one record and scored as expressions."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermofleet.sources.outputs import publish, read_output

# Floating-point summation order across tasks varies between runs; rounding keeps fits reproducible.
DECIMALS = 6

# A light ridge penalty, so that constant or collinear features cannot break a fit.
_RIDGE_PENALTY = 1e-3


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight per feature. The intercept is None if the model is unfitted."""

    intercept: float | None
    weights: Mapping[str, float]

    def value(self) -> Column:
        """Return the intercept plus the weighted sum of the feature columns."""
        terms = (
            F.col(feature) * weight for feature, weight in sorted(self.weights.items())
        )
        return sum(terms, F.lit(self.intercept).cast("double"))

    def probability(self) -> Column:
        """Convert :meth:`value` from log-odds to a probability."""
        return 1 / (1 + F.exp(-self.value()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the model as one JSON record."""
        params = {"intercept": self.intercept, **self.weights}
        columns = (
            F.lit(value).cast("double").alias(name) for name, value in params.items()
        )
        publish(spark.range(1, numPartitions=1).select(*columns), path, format="json")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load the latest model saved at ``path``."""
        params = read_output(spark, path).first().asDict()
        return cls(params.pop("intercept"), params)


def fit_linear(examples: DataFrame, features: Sequence[str], label: str) -> LinearModel:
    """Fit a least-squares regression in one pass over the examples."""
    if examples.isEmpty():
        return LinearModel(None, {})
    return _fit(
        LinearRegression(solver="normal", regParam=_RIDGE_PENALTY),
        examples,
        features,
        label,
    )


def fit_logistic(
    examples: DataFrame, features: Sequence[str], label: str
) -> LinearModel:
    """Fit a logistic regression, falling back to smoothed prior log-odds if a class is missing."""
    n_positive, n_negative = examples.agg(
        F.count_if(label), F.count_if(~F.col(label))
    ).first()
    if not (n_positive and n_negative):
        return LinearModel(math.log((n_positive + 1) / (n_negative + 1)), {})
    return _fit(LogisticRegression(regParam=_RIDGE_PENALTY), examples, features, label)


def _fit(
    estimator: LinearRegression | LogisticRegression,
    examples: DataFrame,
    features: Sequence[str],
    label: str,
) -> LinearModel:
    training = examples.select(
        array_to_vector(F.array(*features).cast("array<double>")).alias("features"),
        F.col(label).cast("double").alias("label"),
    )
    model = estimator.fit(training)
    weights = (
        round(float(weight), DECIMALS) for weight in model.coefficients.toArray()
    )
    return LinearModel(
        round(model.intercept, DECIMALS), dict(zip(features, weights, strict=True))
    )
