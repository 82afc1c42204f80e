"""Trading signals derived from the indicators: trends, crossovers, RSI zones, streaks and market breadth."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pricetide.functions.signals import (
    SMA_PERIOD,
    in_uptrend,
    is_complete,
    rsi_zone,
    simple_return,
)
from pricetide.operators.cuts import WindowExtent
from pricetide.operators.indicators import (
    enrich,
    with_indicators_over,
    build_labelled_rows,
    lookback_rows,
    with_indicators,
)
from pricetide.operators.ordering import (
    desc_rounded,
    last_per_day,
    last_per_group,
    top_per_group,
)
from pricetide.operators.segments import Measures, segment_series
from pricetide.operators.series import DAILY_SERIES_SPEC, Series
from pricetide.sources.scratch import materialize_with_metrics


def filter_above_sma(
    prices: DataFrame, series: Series = DAILY_SERIES_SPEC
) -> DataFrame:
    """Return the rows that close above their moving average, with `sma` and `rsi` added."""
    return with_indicators(prices.filter(series.contains()), series).filter(
        in_uptrend(series.value)
    )


def with_zone(enriched: DataFrame) -> DataFrame:
    """Add a `zone` column that classifies each row's RSI."""
    return enriched.withColumn("zone", rsi_zone(F.col("rsi")))


def crossovers(prices: DataFrame, series: Series = DAILY_SERIES_SPEC) -> DataFrame:
    """Return the rows where the close crosses its moving average, with `direction` 'up' or 'down'.

    Rows with a null close count toward the moving average window, but are skipped when detecting a crossover.
    """
    segments = segment_series(series.rows_of(prices), series, before=SMA_PERIOD - 1)
    priced_rows = (
        with_indicators_over(segments.rows, segments.window(), series.value)
        .filter(F.col(series.value).isNotNull())
        .withColumn("_above", in_uptrend(series.value))
    )
    transitions = segments.finish(segments.changes(priced_rows, "_above"))
    return transitions.withColumn(
        "direction", F.when(F.col("_above"), "up").otherwise("down")
    ).drop("_above")


def with_zone_entries_over(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the indicators, `zone` and `enters`, which flags entry into an extreme zone (false on a series' first row)."""
    is_entry = (F.col("zone") != "neutral") & (
        F.col("zone") != F.lag("zone").over(window)
    )
    return with_zone(with_indicators_over(df, window)).withColumn(
        "enters", F.coalesce(is_entry, F.lit(False))
    )


def _aggregate_runs(
    prices: DataFrame, series: Series, state: Column, aggregates: Measures
) -> DataFrame:
    """Aggregate each run of consecutive rows with the same non-null `state`, an expression that may use the indicators.

    Returns the key, `state`, `start` (the first row's ordering columns), `end` (the last row's time), `length`,
    `is_open` (whether the series ends in this run) and the given `aggregates`.
    """
    # Look back one more row than the indicators need, so the state just before a segment is also exact.
    segments = segment_series(
        series.rows_of(prices), series, before=lookback_rows() + 1, after=1
    )
    window = segments.window()
    states = with_indicators_over(segments.rows, window, series.value).withColumn(
        "state", state
    )
    is_run_start = ~F.col("state").eqNullSafe(F.lag("state").over(window))
    states = states.withColumns(
        {
            "start": F.when(is_run_start, F.struct(*series.order)),
            "_is_last": F.lead(series.time).over(window).isNull(),
        }
    ).filter(F.col("state").isNotNull())
    run_aggs = {
        "end": (F.max, F.col(series.time)),
        "length": (F.sum, F.lit(1)),
        "is_open": (F.max, F.col("_is_last")),
    }
    return segments.runs(states, "state", "start", {**run_aggs, **aggregates})


def uptrend_runs(prices: DataFrame, series: Series = DAILY_SERIES_SPEC) -> DataFrame:
    """Return each run of closes above the moving average, with `start`, `end`, `length`, `is_open` and `peak`."""
    uptrend_state = F.when(in_uptrend(series.value), True)
    return _aggregate_runs(
        prices, series, uptrend_state, {"peak": (F.max, F.col(series.value))}
    ).drop("state")


def zone_runs(prices: DataFrame, series: Series = DAILY_SERIES_SPEC) -> DataFrame:
    """Return each overbought or oversold run, with `zone`, `start`, `end`, `length`, `is_open` and `extreme_rsi`."""
    zone = F.nullif(rsi_zone(F.col("rsi")), F.lit("neutral"))
    runs = _aggregate_runs(
        prices,
        series,
        zone,
        {"_highest": (F.max, F.col("rsi")), "_lowest": (F.min, F.col("rsi"))},
    )
    extreme_rsi = F.when(F.col("state") == "overbought", F.col("_highest")).otherwise(
        F.col("_lowest")
    )
    return (
        runs.withColumn("extreme_rsi", extreme_rsi)
        .drop("_highest", "_lowest")
        .withColumnRenamed("state", "zone")
    )


def breadth_by_day(prices: DataFrame, series: Series = DAILY_SERIES_SPEC) -> DataFrame:
    """Count the uptrending, overbought and oversold tickers per day, using each ticker's last complete row that day."""
    segments = segment_series(
        series.rows_of(prices),
        series,
        before=lookback_rows(),
        after=WindowExtent(1, is_complete()),
    )
    complete_rows = with_indicators_over(
        segments.rows, segments.window(), series.value
    ).filter(is_complete())
    closing_rows = segments.finish(segments.last_per_time(complete_rows))
    uptrend_count = F.count_if(in_uptrend(series.value))
    return (
        with_zone(closing_rows)
        .groupBy(series.time)
        .agg(
            F.count("*").alias("ticker_count"),
            uptrend_count.alias("uptrend_count"),
            (uptrend_count / F.count("*")).alias("uptrend_share"),
            F.count_if(F.col("zone") == "overbought").alias("overbought_count"),
            F.count_if(F.col("zone") == "oversold").alias("oversold_count"),
            F.avg("rsi").alias("mean_rsi"),
        )
    )


def screen_latest(prices: DataFrame, series: Series = DAILY_SERIES_SPEC) -> DataFrame:
    """Return each ticker's latest complete row, with `uptrend`, `zone` and `days_behind` the most recent ticker."""
    latest = last_per_group(
        enrich(prices, series),
        [series.key],
        [series.time, series.value, "sma", "rsi"],
        series,
    )
    latest, metrics = materialize_with_metrics(
        latest, last_day=F.max(F.unix_date(F.to_date(series.time)))
    )
    days_behind = F.lit(metrics["last_day"]).cast("int") - F.unix_date(
        F.to_date(series.time)
    )
    return with_zone(latest.withColumn("uptrend", in_uptrend(series.value))).withColumn(
        "days_behind", days_behind
    )


def returns_after_signals(
    prices: DataFrame, series: Series = DAILY_SERIES_SPEC
) -> DataFrame:
    """Summarize one-period forward returns for each combination of `uptrend` and `zone`."""
    close = F.col(series.value)
    next_close = F.col("target")
    return (
        with_zone(build_labelled_rows(prices, series).filter(close > 0))
        .groupBy(in_uptrend(series.value).alias("uptrend"), "zone")
        .agg(
            F.count("*").alias("row_count"),
            F.avg(simple_return(next_close, close)).alias("mean_return"),
            F.avg((next_close > close).cast("double")).alias("up_share"),
        )
    )


def backtest_trend_following(
    prices: DataFrame, series: Series = DAILY_SERIES_SPEC
) -> DataFrame:
    """Compare each ticker's log return from holding only after uptrend closes with its buy-and-hold log return."""
    close = F.col(series.value)
    next_close = F.col("target")
    log_return = F.log(next_close / close)
    is_invested = in_uptrend(series.value)
    return (
        build_labelled_rows(prices, series)
        .filter((close > 0) & (next_close > 0))
        .groupBy(series.key)
        .agg(
            F.count("*").alias("steps"),
            F.count_if(is_invested).alias("invested_steps"),
            F.sum(F.when(is_invested, log_return).otherwise(0.0)).alias(
                "trend_log_return"
            ),
            F.sum(log_return).alias("hold_log_return"),
        )
    )


def top_movers(
    prices: DataFrame, top_n: int = 10, series: Series = DAILY_SERIES_SPEC
) -> DataFrame:
    """Return each day's top gainers (`side` 'gain') and losers ('loss') by `daily_return`, breaking ties by name."""
    close = F.col(series.value)
    daily_return = F.col("daily_return")
    daily_closes = last_per_day(series.rows_of(prices).filter(close > 0), series)
    # With one row per ticker and day, each window partition is bounded by the number of days.
    prev_close = F.lag(close).over(Window.partitionBy(series.key).orderBy(series.time))
    returns = (
        daily_closes.withColumn("daily_return", simple_return(close, prev_close))
        .filter(daily_return != 0)
        .withColumn("side", F.when(daily_return > 0, "gain").otherwise("loss"))
    )
    return top_per_group(
        returns,
        [series.time, "side"],
        [desc_rounded(F.abs(daily_return)), F.asc(series.key)],
        top_n,
    )


def autocorrelation(
    prices: DataFrame,
    lags: Sequence[int] = (1, 5, 20),
    series: Series = DAILY_SERIES_SPEC,
) -> DataFrame:
    """Compute the Pearson autocorrelation of the series value per ticker and `lag`, measured in rows.

    `correlation` is null if there are fewer than three pairs or either side is constant.
    """
    segments = segment_series(series.rows_of(prices), series, before=max(lags))
    lag_columns = {
        f"_lag_{lag}": F.lag(series.value, lag).over(segments.window()) for lag in lags
    }
    lagged_rows = segments.finish(segments.rows.withColumns(lag_columns))

    def summarize_lag(lag: int) -> Column:
        is_paired = F.col(series.value).isNotNull() & F.col(f"_lag_{lag}").isNotNull()
        current = F.when(is_paired, F.col(series.value))
        lagged = F.when(is_paired, F.col(f"_lag_{lag}"))
        is_defined = (
            (F.count(current) >= 3)
            & (F.min(current) < F.max(current))
            & (F.min(lagged) < F.max(lagged))
        )
        pearson = F.try_divide(
            F.covar_pop(current, lagged), F.stddev_pop(current) * F.stddev_pop(lagged)
        )
        return F.struct(
            F.lit(lag).alias("lag"),
            F.count(current).alias("pair_count"),
            F.when(is_defined, pearson).alias("correlation"),
        )

    per_ticker = lagged_rows.groupBy(series.key).agg(
        F.array(*map(summarize_lag, lags)).alias("_lags")
    )
    return per_ticker.select(series.key, F.inline("_lags"))
