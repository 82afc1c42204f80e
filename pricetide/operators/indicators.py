"""Simple moving average (SMA), relative strength index (RSI) and next-close labels.

Windows are row-based rather than date-based, end at the current row and are partial at the start of a series. Null
values count toward the window size. Indicators are computed over all rows before incomplete rows are filtered out.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from pricetide.functions.numbers import nullify_non_finite
from pricetide.functions.signals import (
    RSI_PERIOD,
    SMA_PERIOD,
    Periods,
    gain,
    is_complete,
    loss,
    relative_strength_index,
)
from pricetide.operators.cuts import WindowExtent
from pricetide.operators.rolling import Term, sum_column, with_trailing_sums
from pricetide.operators.segments import segment_series
from pricetide.operators.series import DAILY_SERIES_SPEC, Series


def lookback_rows(sma_period: int = SMA_PERIOD, rsi_period: int = RSI_PERIOD) -> int:
    """Return the number of preceding rows the indicators need. RSI needs one extra row for its oldest price change."""
    return max(sma_period - 1, rsi_period)


def _with_sums(
    df: DataFrame,
    window: WindowSpec,
    value_col: str,
    sma_periods: Sequence[int] = (),
    rsi_periods: Sequence[int] = (),
) -> DataFrame:
    """Add the helper columns that `_moving_average` and `_mean_change` read."""
    sums = [
        *product((Term.TOTAL, Term.KNOWN), sma_periods),
        *product((Term.GAIN, Term.LOSS), rsi_periods),
    ]
    return with_trailing_sums(
        df.withColumn("_seen", F.row_number().over(window)), window, value_col, sums
    )


def _moving_average(period: int) -> Column:
    return F.try_divide(sum_column(Term.TOTAL, period), sum_column(Term.KNOWN, period))


def _mean_change(term: Term, period: int) -> Column:
    """Return the average gain or loss. Null changes, including the first row's, count as 0 and stay in the divisor."""
    return F.col(sum_column(term, period)) / F.least("_seen", F.lit(period))


def _rsi(period: int) -> Column:
    return relative_strength_index(
        _mean_change(Term.GAIN, period), _mean_change(Term.LOSS, period)
    )


def with_indicators_over(
    df: DataFrame,
    window: WindowSpec,
    value_col: str = "close",
    sma_period: int = SMA_PERIOD,
    rsi_period: int = RSI_PERIOD,
) -> DataFrame:
    """Add `sma` and `rsi` over the given window, so callers can reuse the shuffle for other operations."""
    passthrough_cols = [
        col_name for col_name in df.columns if col_name not in ("sma", "rsi")
    ]
    sums_df = _with_sums(df, window, value_col, [sma_period], [rsi_period])
    return sums_df.select(
        *passthrough_cols,
        _moving_average(sma_period).alias("sma"),
        _rsi(rsi_period).alias("rsi"),
    )


def with_indicators(
    df: DataFrame,
    series: Series = DAILY_SERIES_SPEC,
    sma_period: int = SMA_PERIOD,
    rsi_period: int = RSI_PERIOD,
) -> DataFrame:
    """Add `sma` and `rsi` to every row. Both are null for rows with a null key or time."""
    segments = segment_series(
        nullify_non_finite(df), series, before=lookback_rows(sma_period, rsi_period)
    )
    indicators_df = segments.finish(
        with_indicators_over(
            segments.rows, segments.window(), series.value, sma_period, rsi_period
        )
    )
    # Rows with a null time sort last, so keeping them does not affect the windows of valid rows.
    return indicators_df.withColumns(
        {
            col_name: F.when(series.contains(), F.col(col_name))
            for col_name in ("sma", "rsi")
        }
    )


def enrich(
    prices: DataFrame, series: Series = DAILY_SERIES_SPEC, periods: Periods = Periods()
) -> DataFrame:
    """Return the complete rows of each series with `sma` and `rsi`, as input for reports and models."""
    return with_indicators(prices.filter(series.contains()), series, *periods).filter(
        is_complete()
    )


def with_changes(df: DataFrame, series: Series = DAILY_SERIES_SPEC) -> DataFrame:
    """Return each series row with its `delta` from the previous row, split into `gain` and `loss`."""
    segments = segment_series(series.rows_of(df), series, before=1)
    delta = F.col(series.value) - F.lag(series.value).over(segments.window())
    deltas_df = segments.finish(segments.rows.withColumn("delta", delta))
    return deltas_df.withColumns(
        {"gain": gain(F.col("delta")), "loss": loss(F.col("delta"))}
    )


def with_moving_averages(
    df: DataFrame, periods: Sequence[int], series: Series = DAILY_SERIES_SPEC
) -> DataFrame:
    """Return each series row with one `sma_<period>` column per period."""
    segments = segment_series(series.rows_of(df), series, before=max(periods) - 1)
    sums_df = segments.finish(
        _with_sums(segments.rows, segments.window(), series.value, sma_periods=periods)
    )
    return sums_df.select(
        *df.columns,
        *(_moving_average(period).alias(f"sma_{period}") for period in periods),
    )


def rsi_by_period(
    df: DataFrame, periods: Sequence[int], series: Series = DAILY_SERIES_SPEC
) -> DataFrame:
    """Return one row per series row and `period`, with `avg_gain`, `avg_loss` and `rsi`.

    All periods are computed as columns and then exploded into rows, so each input row is shuffled only once.
    """

    def build_averages_struct(period: int) -> Column:
        return F.struct(
            F.lit(period).alias("period"),
            _mean_change(Term.GAIN, period).alias("avg_gain"),
            _mean_change(Term.LOSS, period).alias("avg_loss"),
        )

    segments = segment_series(series.rows_of(df), series, before=max(periods))
    return (
        segments.finish(
            _with_sums(
                segments.rows, segments.window(), series.value, rsi_periods=periods
            )
        )
        .select(*df.columns, F.inline(F.array(*map(build_averages_struct, periods))))
        .withColumn(
            "rsi", relative_strength_index(F.col("avg_gain"), F.col("avg_loss"))
        )
    )


def with_next_close(prices: DataFrame, series: Series = DAILY_SERIES_SPEC) -> DataFrame:
    """Label complete rows with the next complete row's close (`target`) and time (`target_<time>`); drop unlabelled rows."""
    segments = segment_series(
        series.rows_of(prices).filter(is_complete()), series, after=1
    )
    window = segments.window()
    target_cols = {
        "target": F.lead(series.value).over(window),
        f"target_{series.time}": F.lead(series.time).over(window),
    }
    return segments.finish(segments.rows.withColumns(target_cols)).filter(
        F.col("target").isNotNull()
    )


def enrich_with_target(
    prices: DataFrame, series: Series = DAILY_SERIES_SPEC, periods: Periods = Periods()
) -> DataFrame:
    """Enrich and label rows in one shuffle. `target` is the next complete row's close, or null at the end of a series."""
    segments = segment_series(
        series.rows_of(prices),
        series,
        before=lookback_rows(*periods),
        after=WindowExtent(1, is_complete()),
    )
    window = segments.window()
    complete_df = with_indicators_over(
        segments.rows, window, series.value, *periods
    ).filter(is_complete())
    return segments.finish(
        complete_df.withColumn("target", F.lead(series.value).over(window))
    )


def build_labelled_rows(
    prices: DataFrame, series: Series = DAILY_SERIES_SPEC, periods: Periods = Periods()
) -> DataFrame:
    """Build the training dataset from rows that have all seven features and a `target`."""
    return enrich_with_target(prices, series, periods).filter(
        F.col("target").isNotNull()
    )


def enrich_with_candidates(
    prices: DataFrame,
    sma_periods: Sequence[int],
    rsi_periods: Sequence[int],
    series: Series = DAILY_SERIES_SPEC,
) -> DataFrame:
    """Like `enrich_with_target`, but add an `sma_<period>` or `rsi_<period>` column per period, still in one shuffle."""
    lookback = lookback_rows(max(sma_periods), max(rsi_periods))
    segments = segment_series(
        series.rows_of(prices),
        series,
        before=lookback,
        after=WindowExtent(1, is_complete()),
    )
    window = segments.window()
    complete_df = _with_sums(
        segments.rows, window, series.value, sma_periods, rsi_periods
    ).filter(is_complete())
    enriched_df = complete_df.select(
        *segments.rows.columns,
        *(_moving_average(period).alias(f"sma_{period}") for period in sma_periods),
        *(_rsi(period).alias(f"rsi_{period}") for period in rsi_periods),
    )
    return segments.finish(
        enriched_df.withColumn("target", F.lead(series.value).over(window))
    )
