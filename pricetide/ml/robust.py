"""Least absolute deviations regression, which minimizes MAE and is far more robust to bad prices than least squares.

|r| has no curvature, so Newton's method runs on sqrt(r^2 + s^2) while the smoothing s decays. Each iteration takes two
aggregations: one for the gradient and the Hessian, and one for a line search over several step lengths at once.

Convergence is tested on the duality gap rather than on slowing progress. Any dual weights u with |u| <= 1 that are
orthogonal to the features give a lower bound mean(u * r) on every model's MAE, and each Newton step yields such
weights at no extra cost.
"""

import logging
from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.functions.metrics import FIT_TOLERANCE, mae
from pricetide.functions.numbers import to_double_literal
from pricetide.ml.linear import LinearFit
from pricetide.ml.moments import compute_moments
from pricetide.ml.solver import solve_symmetric, build_symmetric_matrix
from pricetide.schemas import FEATURES

log = logging.getLogger(__name__)

_STEP_LENGTHS = (2.0, 1.0, 0.6, 0.3, 0.1, 0.03, 0.01, 1e-3, 1e-4, 1e-6)
_SMOOTHING_DECAY = 4
_MAX_STEPS = 300


class RobustFit(NamedTuple):
    """A fitted model, its mean absolute error, and a lower bound on the MAE of any linear model."""

    model: LinearFit
    mae: float
    lower_bound: float


class _LineSearchResult(NamedTuple):
    """The best step length and its resulting MAE, with mean(u * r) and max |u| for the step's dual weights u."""

    length: float
    mae: float
    weighted_error: float
    largest_weight: float


def _collect_means(
    df: DataFrame, exprs: Sequence[str], *extra_aggs: str
) -> list[float]:
    return list(
        df.selectExpr(*(f"avg({expr})" for expr in exprs), *extra_aggs).collect()[0]
    )


def _with_residuals(df: DataFrame, model: LinearFit, smoothing: float) -> DataFrame:
    """Add the residual `r` and the smoothed loss's first (`slope`) and second (`curvature`) derivatives at `r`."""
    smoothing_squared = to_double_literal(smoothing**2)
    return (
        df.withColumn("r", F.col("target") - model.prediction())
        .selectExpr("*", f"sqrt(r * r + {smoothing_squared}) AS loss")
        .selectExpr(
            "*",
            "r / loss AS slope",
            f"{smoothing_squared} / (loss * loss * loss) AS curvature",
        )
    )


def _newton_direction(
    residuals_df: DataFrame, feature_means: dict[str, float]
) -> np.ndarray:
    """Compute the Newton update for the intercept and weights. Features are centred to keep it well conditioned."""
    terms = [
        "1",
        *(
            f"(`{name}` - {to_double_literal(mean)})"
            for name, mean in feature_means.items()
        ),
    ]
    hessian_exprs = [
        f"curvature * {a} * {b}" for a, b in combinations_with_replacement(terms, 2)
    ]
    derivatives = np.array(
        _collect_means(
            residuals_df, [*(f"slope * {term}" for term in terms), *hessian_exprs]
        )
    )
    direction = solve_symmetric(
        build_symmetric_matrix(derivatives[len(terms) :], len(terms)),
        derivatives[: len(terms)],
    )
    direction[0] -= direction[1:] @ np.array(list(feature_means.values()))
    return direction


def _line_search(
    residuals_df: DataFrame, prediction_delta: Column, smoothing: float
) -> _LineSearchResult:
    """Evaluate all step lengths in one pass. `prediction_delta` is the change in a row's prediction for a full step."""
    residual_exprs = [
        f"(r - {to_double_literal(length)} * move)" for length in _STEP_LENGTHS
    ]
    loss_exprs = [
        f"sqrt({r} * {r} + {to_double_literal(smoothing**2)})" for r in residual_exprs
    ]
    weighted_df = residuals_df.withColumn("move", prediction_delta).selectExpr(
        "*", "slope - curvature * move AS u"
    )
    *metrics, weighted_error, largest_weight = _collect_means(
        weighted_df,
        [*loss_exprs, *(f"abs({r})" for r in residual_exprs), "u * r"],
        "max(abs(u))",
    )
    best_index = int(np.argmin(metrics[: len(loss_exprs)]))
    return _LineSearchResult(
        _STEP_LENGTHS[best_index],
        metrics[len(loss_exprs) + best_index],
        weighted_error,
        largest_weight,
    )


def fit_least_absolute(
    df: DataFrame, features: Sequence[str] = FEATURES, tolerance: float = 1e-3
) -> RobustFit | None:
    """Fit `target` until the MAE is provably within `tolerance` of the optimum. Return None for empty input."""
    moments = compute_moments(df, [*features, "target"])
    if not moments.rows:
        return None
    feature_means = dict(
        zip(
            features,
            np.where(moments.varies, moments.means, moments.lows),
            strict=False,
        )
    )
    abs_tolerance = FIT_TOLERANCE * max(abs(moments.lows[-1]), abs(moments.highs[-1]))

    def build_model(coefficients: np.ndarray) -> LinearFit:
        intercept, *weights = coefficients.tolist()
        return LinearFit(
            intercept, dict(zip(features, weights, strict=True)), moments.rows
        )

    model = LinearFit.from_moments(moments, features)
    best = RobustFit(model, df.agg(mae(model.prediction())).collect()[0][0], 0.0)
    smoothing = best.mae / _SMOOTHING_DECAY
    for iteration in range(_MAX_STEPS):
        log.info(
            "After %d steps the MAE is %.8g, and can't go below %.8g.",
            iteration,
            best.mae,
            best.lower_bound,
        )
        if best.mae <= (1 + tolerance) * best.lower_bound + abs_tolerance:
            return best

        residuals_df = _with_residuals(df, model, smoothing)
        direction = _newton_direction(residuals_df, feature_means)
        step = _line_search(
            residuals_df, build_model(direction).prediction(), smoothing
        )
        model = build_model(np.array(model.coefficients) + step.length * direction)
        if step.mae < best.mae:
            best = best._replace(model=model, mae=step.mae)
        best = best._replace(
            lower_bound=max(
                best.lower_bound, step.weighted_error / max(1.0, step.largest_weight)
            )
        )
        # Reduce smoothing once full steps are accepted and the gap is due to smoothing, not distance to the optimum.
        if (
            step.length >= 1
            and step.mae - step.weighted_error > tolerance / 2 * step.mae
        ):
            smoothing /= _SMOOTHING_DECAY
    raise RuntimeError(
        f"The fit reached an MAE of {best.mae}, but can only prove a least MAE of {best.lower_bound}."
    )
