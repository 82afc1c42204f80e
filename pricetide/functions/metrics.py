"""Regression metrics that evaluate predictions against the `target` column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative tolerance for matching a constant target, since fitted values have floating-point rounding error.
FIT_TOLERANCE = 1e-12


def _error(prediction: Column | str) -> Column:
    return F.col("target") - (
        F.col(prediction) if isinstance(prediction, str) else prediction
    )


def absolute_error(prediction: Column | str) -> Column:
    """Compute the row-wise absolute difference between the target and the prediction."""
    return F.abs(_error(prediction))


def mae(prediction: Column | str) -> Column:
    """Compute the mean absolute error, ignoring rows with a null target or prediction."""
    return F.avg(absolute_error(prediction))


def mse(prediction: Column | str) -> Column:
    """Compute the mean squared error, ignoring rows with a null target or prediction."""
    error = _error(prediction)
    return F.avg(error * error)


def rmse(prediction: Column | str) -> Column:
    """Compute the root mean squared error, ignoring rows with a null target or prediction."""
    return F.sqrt(mse(prediction))


def r2(prediction: Column | str, rel_tol: float = 0.0) -> Column:
    """Compute R-squared (1 - SSE/SST). Every row must have a non-null target and prediction.

    A constant target scores 1 if the predictions match it within the relative tolerance `rel_tol`, otherwise 0.
    """
    within_tolerance = F.max(absolute_error(prediction)) <= rel_tol * F.abs(
        F.max("target")
    )
    score = 1 - F.try_divide(mse(prediction), F.var_pop("target"))
    return F.when(
        F.min("target") == F.max("target"), within_tolerance.cast("double")
    ).otherwise(score)


def regression_scores(prediction: Column | str, rel_tol: float = 0.0) -> list[Column]:
    """Return the `mae`, `rmse` and `r2` aggregate expressions."""
    return [
        mae(prediction).alias("mae"),
        rmse(prediction).alias("rmse"),
        r2(prediction, rel_tol).alias("r2"),
    ]
