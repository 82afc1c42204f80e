"""Counts, means and covariances: the sufficient statistics for scaling, correlation and least-squares fitting.

A single partial aggregation computes them for any number of groups, and group moments can be merged. Fits on many
overlapping row or feature subsets can therefore share one pass over the data.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pricetide.ml.solver import build_symmetric_matrix

# The origin only affects numerical precision, so the median of any small sample is sufficient.
_ORIGIN_SAMPLE_ROWS = 49


def aggregate_moments(
    df: DataFrame, group_cols: Sequence[str], origins: Mapping[str, Column]
) -> DataFrame:
    """Aggregate non-null columns into `rows`, `means`, `lows`, `highs` and `covariances` (upper triangle) per group.

    Each column is shifted by its origin, a typical value that must be constant within a group. Products of raw values
    would cause catastrophic cancellation, and Spark's built-in covariance is several times slower than a sum.
    """
    values_df = df.select(
        *group_cols,
        *(F.col(name).cast("double").alias(f"x{i}") for i, name in enumerate(origins)),
        *(origin.alias(f"origin{i}") for i, origin in enumerate(origins.values())),
    )
    indices = range(len(origins))
    stat_exprs = {
        "means": [f"max(origin{i}) + sum(d{i}) / count(*)" for i in indices],
        "lows": [f"min(x{i})" for i in indices],
        "highs": [f"max(x{i})" for i in indices],
        "covariances": [
            f"(sum(d{i} * d{j}) - sum(d{i}) * sum(d{j}) / count(*)) / count(*)"
            for i, j in combinations_with_replacement(indices, 2)
        ],
    }
    array_cols = [
        F.expr(f"array({', '.join(exprs)})").alias(name)
        for name, exprs in stat_exprs.items()
    ]
    shifted_df = values_df.selectExpr(
        "*", *(f"x{i} - origin{i} AS d{i}" for i in indices)
    )
    return shifted_df.groupBy(*group_cols).agg(F.count("*").alias("rows"), *array_cols)


@dataclass(frozen=True, eq=False)
class Moments:
    """Population moments of columns over a set of rows. Adding two instances gives the moments of the combined rows."""

    columns: tuple[str, ...]
    rows: int
    means: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    covariances: np.ndarray

    @classmethod
    def from_row(cls, columns: Sequence[str], row: Row) -> "Moments":
        means, lows, highs, upper_triangle = (
            np.array(row[name], float)
            for name in ("means", "lows", "highs", "covariances")
        )
        return cls(
            tuple(columns),
            row["rows"],
            means,
            lows,
            highs,
            build_symmetric_matrix(upper_triangle, len(columns)),
        )

    @property
    def varies(self) -> np.ndarray:
        """Boolean mask of non-constant columns. Uses min and max because the variance is subject to rounding error."""
        return self.lows < self.highs

    @property
    def deviations(self) -> np.ndarray:
        return np.where(
            self.varies, np.sqrt(np.diag(self.covariances).clip(min=0)), 0.0
        )

    def correlation(self, col1: str, col2: str) -> float | None:
        """Return the Pearson correlation, or None if either column is constant."""
        i = self.columns.index(col1)
        j = self.columns.index(col2)
        stddev_product = self.deviations[i] * self.deviations[j]
        return (
            float(self.covariances[i, j] / stddev_product)
            if stddev_product > 0
            else None
        )

    def select(self, columns: Sequence[str]) -> "Moments":
        """Return the moments for a subset of the columns."""
        indices = [self.columns.index(name) for name in columns]
        covariances = self.covariances[np.ix_(indices, indices)]
        return Moments(
            tuple(columns),
            self.rows,
            self.means[indices],
            self.lows[indices],
            self.highs[indices],
            covariances,
        )

    def with_last_column(self, mean: float, covariances: Sequence[float]) -> "Moments":
        """Return a copy that replaces the last column's mean and its covariances with the other columns."""
        matrix = self.covariances.copy()
        matrix[-1, :-1] = matrix[:-1, -1] = covariances
        return replace(self, means=np.append(self.means[:-1], mean), covariances=matrix)

    def __add__(self, other: "Moments") -> "Moments":
        if not (self.rows and other.rows):
            return self if self.rows else other
        row_count = self.rows + other.rows
        weight = other.rows / row_count
        mean_delta = other.means - self.means
        within_cov = (1 - weight) * self.covariances + weight * other.covariances
        between_cov = weight * (1 - weight) * np.outer(mean_delta, mean_delta)
        lows = np.minimum(self.lows, other.lows)
        highs = np.maximum(self.highs, other.highs)
        return Moments(
            self.columns,
            row_count,
            self.means + weight * mean_delta,
            lows,
            highs,
            within_cov + between_cov,
        )


def _collect_moments(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> list[Row]:
    medians = np.median(
        np.array(
            df.select(*columns).take(_ORIGIN_SAMPLE_ROWS) or [[0] * len(columns)], float
        ),
        axis=0,
    )
    origins = {
        name: F.lit(value)
        for name, value in zip(columns, medians.tolist(), strict=True)
    }
    return aggregate_moments(df, group_cols, origins).collect()


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute moments over all rows. A small sample is fetched first, so materialize expensive inputs beforehand."""
    return Moments.from_row(columns, _collect_moments(df, [], columns)[0])


def compute_moments_by_group(
    df: DataFrame, group_col: str, columns: Sequence[str]
) -> dict[int, Moments]:
    """Compute moments per group in ascending key order. `group_col` must have low cardinality, like a year or fold."""
    group_rows = sorted(
        _collect_moments(df, [group_col], columns), key=lambda row: row[group_col]
    )
    return {row[group_col]: Moments.from_row(columns, row) for row in group_rows}
