"""Ordinary least squares with an intercept and no regularization, solved in closed form from the data's moments.

The four prices and their average are nearly collinear. On linearly dependent features, MLlib's solver falls back
to an iterative approximation, whereas a pseudo-inverse of the correlation matrix stays exact.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.functions.numbers import to_double_literal
from pricetide.ml.moments import Moments, compute_moments, aggregate_moments
from pricetide.ml.scaler import Z_FEATURES
from pricetide.ml.solver import solve_least_squares, build_symmetric_matrix
from pricetide.operators.skew import skew_aware_join
from pricetide.schemas import FEATURES

_ROUNDING_TOLERANCE = 1e-8


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model that scores rows with native column expressions."""

    intercept: float
    weights: dict[str, float]
    train_rows: int

    @classmethod
    def from_moments(
        cls, moments: Moments, features: Sequence[str] = FEATURES
    ) -> "LinearFit":
        """Compute the least-squares fit of `target` on the features from their moments."""
        if not moments.rows:
            return cls(0.0, dict.fromkeys(features, 0.0), 0)
        selected = moments.select([*features, "target"])
        intercept, *weights = solve_least_squares(
            selected.means, selected.covariances, selected.varies
        ).tolist()
        return cls(intercept, dict(zip(features, weights, strict=True)), moments.rows)

    @property
    def coefficients(self) -> list[float]:
        return [self.intercept, *self.weights.values()]

    def as_sql(self) -> str:
        terms = [
            f"{to_double_literal(weight)} * `{name}`"
            for name, weight in self.weights.items()
        ]
        return " + ".join([to_double_literal(self.intercept), *terms])

    def prediction(self) -> Column:
        return F.expr(self.as_sql())

    def score(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column. Return an empty DataFrame if the model had no training rows."""
        return df.withColumn("prediction", self.prediction()).where(
            F.lit(self.train_rows > 0)
        )


def _estimate_rounding_error(moments: Moments) -> float:
    """Estimate the relative rounding error of the weights. Return infinity if a feature is constant."""
    if not moments.deviations.all() or not np.isfinite(moments.covariances).all():
        return np.inf
    correlations = moments.covariances / np.outer(
        moments.deviations, moments.deviations
    )
    return np.linalg.cond(correlations) * np.sqrt(moments.rows) * np.finfo(float).eps


def fit_linear(df: DataFrame, features: Sequence[str] = FEATURES) -> LinearFit:
    """Fit a single linear model of `target` on all rows using one aggregation.

    Rounding error in the sums grows with the row count, and collinear features amplify it. When it could be
    significant, a second pass refines the initial solution by fitting its residuals and adding the correction.
    """
    moments = compute_moments(df, [*features, "target"])
    initial_fit = LinearFit.from_moments(moments, features)
    if (
        not moments.rows
        or _estimate_rounding_error(moments.select(features)) < _ROUNDING_TOLERANCE
    ):
        return initial_fit
    feature_means = zip(features, moments.means[:-1], strict=True)
    covariance_exprs = [
        f"avg(r * (`{name}` - {to_double_literal(mean)}))"
        for name, mean in feature_means
    ]
    residuals_df = df.withColumn("r", F.col("target") - initial_fit.prediction())
    residual_mean, *covariances = residuals_df.selectExpr(
        "avg(r)", *covariance_exprs
    ).collect()[0]
    correction = LinearFit.from_moments(
        moments.with_last_column(residual_mean, covariances), features
    )
    weights = {
        name: weight + correction.weights[name]
        for name, weight in initial_fit.weights.items()
    }
    return LinearFit(
        initial_fit.intercept + correction.intercept, weights, moments.rows
    )


def fit_linear_per_key(
    df: DataFrame, key: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Fit one model per key and return its `train_rows` and `coefficients`, for use with `apply_coefficients`.

    Rows are reduced to moments map-side, so neither a long series nor a large number of keys overloads one task.
    """
    columns = [*features, "target"]
    num_columns = len(columns)

    @F.pandas_udf("array<double>")
    def solve(
        means: pd.Series, covariances: pd.Series, lows: pd.Series, highs: pd.Series
    ) -> pd.Series:
        is_nonconstant = np.stack(lows) < np.stack(highs)
        return pd.Series(
            list(
                solve_least_squares(
                    np.stack(means),
                    build_symmetric_matrix(np.stack(covariances), num_columns),
                    is_nonconstant,
                )
            )
        )

    means_df = df.groupBy(key).agg(
        *(F.avg(name).alias(f"_mean_{name}") for name in columns)
    )
    moments_df = aggregate_moments(
        skew_aware_join(df, means_df, key),
        [key],
        {name: F.col(f"_mean_{name}") for name in columns},
    )
    coefficients = solve("means", "covariances", "lows", "highs")
    return moments_df.select(
        key, F.col("rows").alias("train_rows"), coefficients.alias("coefficients")
    )


def apply_coefficients(
    coefficients_col: str, features: Sequence[str] = FEATURES
) -> Column:
    """Build the prediction expression from an array column that holds the intercept followed by the weights."""
    terms = (
        F.col(coefficients_col)[index] * F.col(name)
        for index, name in enumerate(features, start=1)
    )
    return sum(terms, F.col(coefficients_col)[0])


class LeastSquaresEstimator(Estimator):
    """Estimator that runs `fit_linear` on the z-scores. Its model supports native MLlib persistence."""

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        formula = fit_linear(dataset, Z_FEATURES).as_sql()
        return PipelineModel(
            [
                SQLTransformer(
                    statement=f"SELECT *, {formula} AS prediction FROM __THIS__"
                )
            ]
        )
