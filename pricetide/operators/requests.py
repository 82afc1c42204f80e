"""Lookups for user ticker requests. Like the price data, requests are skewed toward popular tickers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions.signals import is_complete
from pricetide.operators.cuts import WindowExtent
from pricetide.operators.indicators import with_indicators_over, lookback_rows
from pricetide.operators.segments import segment_series
from pricetide.operators.series import DAILY_SERIES_SPEC, INTRADAY_SERIES_SPEC, Series
from pricetide.operators.skew import skew_aware_join

# Bars and requests share one timeline. Requests sort after bars with the same timestamp, so the match is inclusive.
_AS_OF_SERIES = Series(time="ts", ties=("is_request", "id"), drop_copies=True)


def with_availability(
    requests: DataFrame, predictions: DataFrame, prices: DataFrame
) -> DataFrame:
    """Add `has_predictions` and `has_indicators` to every request. Both are false when `name` is null."""
    prediction_flags_df = predictions.select(
        "name", F.lit(True).alias("has_predictions")
    )
    indicator_flags_df = (
        DAILY_SERIES_SPEC.rows_of(prices)
        .filter(is_complete())
        .select("name", F.lit(True).alias("has_indicators"))
    )
    flags = ("has_predictions", "has_indicators")
    availability_df = (
        prediction_flags_df.unionByName(indicator_flags_df, allowMissingColumns=True)
        .groupBy("name")
        .agg(*(F.max(flag).alias(flag) for flag in flags))
    )
    return skew_aware_join(requests, availability_df, "name", "left").fillna(
        False, subset=flags
    )


def build_requested_charts(
    prices: DataFrame, requests: DataFrame, series: Series = DAILY_SERIES_SPEC
) -> DataFrame:
    """Run `build_indicator_charts` for the requested tickers only."""
    return build_indicator_charts(
        skew_aware_join(
            prices, requests.select(series.key).distinct(), series.key, "left_semi"
        ),
        series,
    )


def build_indicator_charts(
    prices: DataFrame, series: Series = DAILY_SERIES_SPEC
) -> DataFrame:
    """Return the complete rows with `sma`, `rsi` and their `position` on the ticker's chart."""
    segments = segment_series(series.rows_of(prices), series, before=lookback_rows())
    complete_df = with_indicators_over(
        segments.rows, segments.window(), series.value
    ).filter(is_complete())
    return segments.finish(segments.with_position(complete_df))


def indicators_as_of(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Return each `request_id` with the `bar_id`, `ts`, `close`, `sma` and `rsi` of its ticker's latest bar at that time.

    Implements an as-of join without a join by unioning requests with bars, sorting and forward-filling the latest bar.
    """
    timeline_df = (
        INTRADAY_SERIES_SPEC.rows_of(bars)
        .select(
            "name",
            "ts",
            F.lit(False).alias("is_request"),
            F.col("bar_id").alias("id"),
            "close",
        )
        .unionByName(
            requests.selectExpr(
                "name", "requested_at AS ts", "true AS is_request", "request_id AS id"
            ),
            allowMissingColumns=True,
        )
    )
    is_bar = ~F.col("is_request")
    # A segment may start with a request, so the overlap includes the preceding bar and that bar's lookback rows.
    segments = segment_series(
        timeline_df, _AS_OF_SERIES, before=WindowExtent(lookback_rows() + 1, is_bar)
    )
    indicators_df = with_indicators_over(segments.rows, segments.window("is_request"))
    bar = F.when(
        is_bar, F.struct(F.col("id").alias("bar_id"), "ts", "close", "sma", "rsi")
    )
    latest_bar = F.last(bar, ignorenulls=True).over(segments.so_far())
    filled_df = indicators_df.withColumn(
        "_bar", F.when(_AS_OF_SERIES.contains(), latest_bar)
    )
    return (
        segments.finish(filled_df)
        .filter("is_request")
        .select(F.col("id").alias("request_id"), "_bar.*")
    )
