"""Detect bad prices and unadjusted splits by iteratively sigma-clipping each ticker's returns.

Each iteration flags returns that are too far from the mean of the remaining inliers. Removing them lowers the standard
deviation, so the next iteration may find more. Tickers that fit in one task are clipped in memory after a single
shuffle. Larger tickers are never collected into one task: each iteration runs as a distributed aggregation.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from pricetide.functions.signals import simple_return
from pricetide.operators.segments import segment_series
from pricetide.operators.series import DAILY_SERIES_SPEC, Series
from pricetide.operators.skew import skew_aware_join, stage_for_join
from pricetide.sources.scratch import materialize

DEFAULT_STDDEV_THRESHOLD = 4.0

# Prevents floating-point noise from producing outliers when all returns are equal.
_TOLERANCE = 1e-12
_MAX_ROWS_IN_MEMORY = 2_000_000


def with_returns(prices: DataFrame, series: Series = DAILY_SERIES_SPEC) -> DataFrame:
    """Add `daily_return` relative to the previous row in the series, dropping rows where it is null."""
    segments = segment_series(series.rows_of(prices), series, before=1)
    daily_return = simple_return(
        F.col(series.value), F.lag(series.value).over(segments.window())
    )
    return segments.finish(
        segments.rows.withColumn("daily_return", daily_return)
    ).filter(F.col("daily_return").isNotNull())


def find_outlier_returns(
    prices: DataFrame,
    stddev_threshold: float = DEFAULT_STDDEV_THRESHOLD,
    series: Series = DAILY_SERIES_SPEC,
) -> DataFrame:
    """Return each outlier's key and order columns, `daily_return` and the 1-based iteration that flagged it."""
    series = series.measured(prices.filter(series.contains()))
    returns = with_returns(prices, series).select(
        series.key, *series.order, "daily_return"
    )
    return flag_outlier_returns(returns, series, stddev_threshold)


def flag_outlier_returns(
    returns: DataFrame,
    series: Series,
    stddev_threshold: float = DEFAULT_STDDEV_THRESHOLD,
) -> DataFrame:
    """Return outlier rows with the iteration that flagged them. `daily_return` must not be null."""
    if stddev_threshold < 1:
        raise ValueError(
            "Within less than one deviation, a pass could flag every return."
        )
    key = series.key
    key_skew = series.measured(returns).load
    max_rows_per_task = min(key_skew.hot_above, _MAX_ROWS_IN_MEMORY)
    if key_skew.largest_key_rows <= max_rows_per_task:
        return _sigma_clip_in_memory(returns, key, stddev_threshold)

    returns = materialize(returns)
    with_counts_df = skew_aware_join(
        returns,
        returns.groupBy(key).count().filter(F.col("count") > max_rows_per_task),
        key,
        "left",
    )
    is_large_key = F.col("count").isNotNull()
    small_keys_df = with_counts_df.filter(~is_large_key).drop("count")
    large_keys_df = materialize(with_counts_df.filter(is_large_key).drop("count"))
    return _sigma_clip_in_memory(small_keys_df, key, stddev_threshold).unionByName(
        _sigma_clip_distributed(large_keys_df, key, stddev_threshold)
    )


def _sigma_clip_in_memory(
    returns: DataFrame, key: str, stddev_threshold: float
) -> DataFrame:
    def find_ticker_outliers(ticker_table: pa.Table) -> pa.Table:
        values = ticker_table["daily_return"].to_numpy()
        found_in_round = np.zeros(len(values), dtype=np.int32)
        for iteration in count(1):
            inlier_indices = np.flatnonzero(found_in_round == 0)
            inliers = values[inlier_indices]
            outlier_indices = inlier_indices[
                np.abs(inliers - inliers.mean())
                > stddev_threshold * inliers.std() + _TOLERANCE
            ]
            if not outlier_indices.size:
                break
            found_in_round[outlier_indices] = iteration
        return ticker_table.append_column(
            "found_in_round", pa.array(found_in_round)
        ).filter(found_in_round > 0)

    schema = StructType([*returns.schema, StructField("found_in_round", IntegerType())])
    return returns.groupBy(key).applyInArrow(find_ticker_outliers, schema)


def _sigma_clip_distributed(
    returns: DataFrame, key: str, stddev_threshold: float
) -> DataFrame:
    """Iteratively narrow each ticker's `_limits`, then use their `_history` to find when each outlier was excluded."""
    daily_return = F.col("daily_return")

    def is_within_bounds(bounds: Column) -> Column:
        return daily_return.between(bounds["low"], bounds["high"])

    def compute_next_bounds(inliers_df: DataFrame) -> DataFrame:
        """Return new bounds only for tickers with outliers in this iteration."""
        max_deviation = stddev_threshold * F.stddev_pop(daily_return) + _TOLERANCE
        low = F.greatest(F.avg(daily_return) - max_deviation, F.min(daily_return))
        high = F.least(F.avg(daily_return) + max_deviation, F.max(daily_return))
        has_outliers = ~F.isnan(max_deviation) & (
            (low > F.min(daily_return)) | (high < F.max(daily_return))
        )
        bounds = F.when(has_outliers, F.struct(low.alias("low"), high.alias("high")))
        return inliers_df.groupBy(key).agg(bounds.alias("_limits")).dropna()

    bounds_df = compute_next_bounds(returns).withColumn("_history", F.array("_limits"))
    while (staged := stage_for_join(bounds_df, unfinished=F.count("_limits"))).measured[
        "unfinished"
    ]:
        next_bounds_df = compute_next_bounds(
            skew_aware_join(returns, staged, key).filter(
                is_within_bounds(F.col("_limits"))
            )
        )
        bounds_df = (
            staged.stored.drop("_limits")
            .join(next_bounds_df, key, "left")
            .withColumn(
                "_history",
                F.array_compact(F.array_append("_history", F.col("_limits"))),
            )
        )

    found_in_round = F.array_position(
        F.transform("_history", is_within_bounds), False
    ).cast("int")
    outliers_df = skew_aware_join(returns, staged, key).filter(
        ~is_within_bounds(F.element_at("_history", -1))
    )
    return outliers_df.select(*returns.columns, found_in_round.alias("found_in_round"))
