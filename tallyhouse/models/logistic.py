"""Regularized logistic regression that also handles empty or single-class training data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, expr, lit

from tallyhouse.sources.scratch import materialize


@dataclass(frozen=True)
class LogisticModel:
    """An intercept and a weight per feature. Features are SQL expressions; null counts as 0."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], successes: Column, trials: Column
    ) -> LogisticModel:
        """Fit on aggregated binomial counts, with a standard normal prior on the weights.

        Iteratively reweighted least squares needs only a few passes over the data. A pseudocount of
        0.5 is added for each outcome so that the fit is defined for single-class or empty input.
        """
        observed = materialize(
            df.select(
                expr(f"array({', '.join(map(_build_feature_sql, features))})").alias(
                    "features"
                ),
                (successes.cast("double") / trials).alias("label"),
                trials.cast("double").alias("trials"),
            ),
            "training-rows",
        )
        pseudo_observations = df.sparkSession.range(2, numPartitions=1).select(
            array_repeat(lit(0.0), len(features)), col("id").cast("double"), lit(0.5)
        )
        training_data = observed.union(pseudo_observations).withColumn(
            "features", array_to_vector("features")
        )
        reg_param = 1 / training_data.agg(F.sum("trials")).first()[0]
        model = GeneralizedLinearRegression(
            family="binomial", weightCol="trials", regParam=reg_param, tol=1e-4
        ).fit(training_data)
        weights = model.coefficients.toArray().tolist()
        return cls(model.intercept, dict(zip(features, weights, strict=True)))

    def probability(self) -> Column:
        """Return the predicted probability as a native SQL expression that supports codegen."""
        terms = [
            f"{weight!r}D * {_build_feature_sql(feature)}"
            for feature, weight in self.weights.items()
        ]
        return expr(f"1 / (1 + exp(-({self.intercept!r}D + {' + '.join(terms)})))")


def _build_feature_sql(feature: str) -> str:
    return f"coalesce(CAST({feature} AS DOUBLE), 0D)"
