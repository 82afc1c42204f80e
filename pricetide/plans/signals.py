"""Queries for per-ticker and market-wide trading signals derived from the indicators."""

from pyspark.sql import DataFrame, SparkSession

from pricetide.operators import signals
from pricetide.operators.indicators import enrich
from pricetide.operators.outliers import find_outlier_returns
from pricetide.operators.series import INTRADAY_SERIES_SPEC
from pricetide.plans.common_sql import (
    BAR_INDICATORS,
    DAILY_ENRICHED,
    DAILY_INDICATORS,
    DAILY_LABELLED,
    DAILY_SERIES,
)
from pricetide.sources.tables import read_table


def close_above_sma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a ticker closed above its SMA, along with its RSI."""
    above_sma_df = signals.filter_above_sma(read_table(spark, data_dir, "daily_prices"))
    return above_sma_df.select("row_id", "name", "date", "close", "sma", "rsi")


CLOSE_ABOVE_SMA_SQL = (
    f"SELECT row_id, name, date, close, sma, rsi FROM {DAILY_INDICATORS} WHERE uptrend"
)


def rsi_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each enriched row as overbought, oversold or neutral."""
    zones_df = signals.with_zone(enrich(read_table(spark, data_dir, "daily_prices")))
    return zones_df.select("row_id", "name", "date", "rsi", "zone")


RSI_ZONES_SQL = f"SELECT row_id, name, date, rsi, zone FROM {DAILY_ENRICHED}"


def sma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which the close crosses its SMA, starting or ending an uptrend."""
    crossovers_df = signals.crossovers(read_table(spark, data_dir, "daily_prices"))
    return crossovers_df.select("row_id", "name", "date", "close", "sma", "direction")


SMA_CROSSOVERS_SQL = f"""
    SELECT row_id, name, date, close, sma, CASE WHEN uptrend THEN 'up' ELSE 'down' END AS direction
    FROM {DAILY_INDICATORS} WHERE close IS NOT NULL
    QUALIFY uptrend <> lag(uptrend) OVER (PARTITION BY name ORDER BY place)"""


def uptrend_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per run of consecutive intraday bars that close above the SMA."""
    return signals.uptrend_runs(
        read_table(spark, data_dir, "intraday_prices"), INTRADAY_SERIES_SPEC
    ).selectExpr(
        "start.bar_id AS start_bar_id",
        "name",
        "start.ts AS start_ts",
        "`end` AS end_ts",
        "length AS bar_count",
        "peak AS peak_close",
        "is_open",
    )


UPTREND_STREAKS_SQL = f"""
    SELECT arg_min(bar_id, place) AS start_bar_id, name, min(ts) AS start_ts, max(ts) AS end_ts,
           count(*) AS bar_count, max(close) AS peak_close, max(place) = max(bars) AS is_open
    FROM (
        SELECT *, place - row_number() OVER (PARTITION BY name, uptrend ORDER BY place) AS run,
               count(*) OVER (PARTITION BY name) AS bars
        FROM {BAR_INDICATORS})
    WHERE uptrend GROUP BY name, run"""


def rsi_zone_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's overbought and oversold runs with their length and most extreme RSI."""
    return signals.zone_runs(read_table(spark, data_dir, "daily_prices")).selectExpr(
        "start.row_id AS start_row_id",
        "name",
        "zone",
        "start.date AS start_date",
        "`end` AS end_date",
        "length AS row_count",
        "extreme_rsi",
    )


RSI_ZONE_EPISODES_SQL = f"""
    SELECT arg_min(row_id, place) AS start_row_id, name, zone, min(date) AS start_date, max(date) AS end_date,
           count(*) AS row_count, CASE zone WHEN 'overbought' THEN max(rsi) ELSE min(rsi) END AS extreme_rsi
    FROM (SELECT *, place - row_number() OVER (PARTITION BY name, zone ORDER BY place) AS run FROM {DAILY_INDICATORS})
    WHERE zone <> 'neutral' GROUP BY name, zone, run"""


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily market breadth: how many tickers are in an uptrend, overbought or oversold."""
    return signals.breadth_by_day(read_table(spark, data_dir, "daily_prices"))


MARKET_BREADTH_SQL = f"""
    SELECT date, count(*) AS ticker_count, count(*) FILTER (uptrend) AS uptrend_count,
           uptrend_count / ticker_count AS uptrend_share, count(*) FILTER (rsi > 70) AS overbought_count,
           count(*) FILTER (rsi < 30) AS oversold_count, avg(rsi) AS mean_rsi
    FROM (FROM {DAILY_ENRICHED} QUALIFY row_id = max(row_id) OVER (PARTITION BY name, date))
    GROUP BY date"""


def latest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest close, trend and RSI zone for stock screening."""
    return signals.screen_latest(read_table(spark, data_dir, "daily_prices"))


LATEST_SIGNALS_SQL = f"""
    SELECT name, date, close, sma, rsi, uptrend, zone, (max(date) OVER () - date)::INT AS days_behind
    FROM {DAILY_ENRICHED} QUALIFY place = max(place) OVER (PARTITION BY name)"""


def signal_next_day_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate next-day returns by trend and RSI zone."""
    return signals.returns_after_signals(read_table(spark, data_dir, "daily_prices"))


SIGNAL_NEXT_DAY_RETURNS_SQL = f"""
    SELECT uptrend, zone, count(*) AS row_count, avg(target / close - 1) AS mean_return,
           count(*) FILTER (target > close) / count(*) AS up_share
    FROM {DAILY_LABELLED} WHERE close > 0 GROUP BY uptrend, zone"""


def trend_following_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a trend-following strategy against buy-and-hold for each ticker."""
    return signals.backtest_trend_following(read_table(spark, data_dir, "daily_prices"))


TREND_FOLLOWING_RETURNS_SQL = f"""
    SELECT name, count(*) AS steps, count(*) FILTER (uptrend) AS invested_steps,
           coalesce(sum(ln(target / close)) FILTER (uptrend), 0) AS trend_log_return,
           sum(ln(target / close)) AS hold_log_return
    FROM {DAILY_LABELLED} WHERE close > 0 AND target > 0 GROUP BY name"""


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each trading day."""
    movers_df = signals.top_movers(read_table(spark, data_dir, "daily_prices"))
    return movers_df.select("date", "side", "position", "name", "close", "daily_return")


DAILY_TOP_MOVERS_SQL = f"""
    SELECT date, CASE WHEN daily_return > 0 THEN 'gain' ELSE 'loss' END AS side,
           row_number() OVER (PARTITION BY date, side ORDER BY round(abs(daily_return), 9) DESC, name)::INT AS position,
           name, close, daily_return
    FROM (
        SELECT *, close / lag(close) OVER (PARTITION BY name ORDER BY date) - 1 AS daily_return
        FROM (FROM {DAILY_SERIES} WHERE close > 0 QUALIFY row_id = max(row_id) OVER (PARTITION BY name, date)))
    WHERE daily_return <> 0 QUALIFY position <= 10"""


def close_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of each ticker's close, which explains why the models score so well."""
    return signals.autocorrelation(read_table(spark, data_dir, "daily_prices"))


CLOSE_AUTOCORRELATION_SQL = " UNION ALL ".join(
    f"""SELECT name, {lag} AS lag, count(close + earlier) AS pair_count,
               CASE WHEN pair_count >= 3 AND count(DISTINCT close) FILTER (earlier IS NOT NULL) > 1
                         AND count(DISTINCT earlier) FILTER (close IS NOT NULL) > 1
                    THEN corr(close, earlier) END AS correlation
        FROM (SELECT *, lag(close, {lag}) OVER (PARTITION BY name ORDER BY date, row_id) AS earlier FROM {DAILY_SERIES})
        GROUP BY name""" for lag in (1, 5, 20)
)


def return_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's outlier returns, which suggest bad prices or unadjusted stock splits."""
    outliers_df = find_outlier_returns(read_table(spark, data_dir, "daily_prices"))
    return outliers_df.select(
        "row_id", "name", "date", "daily_return", "found_in_round"
    )


RETURN_OUTLIERS_SQL = f"""
    WITH RECURSIVE passes AS (
        SELECT row_id, name, date, close / previous - 1 AS daily_return, 0 AS found_in_round, false AS flagged
        FROM (SELECT *, lag(close) OVER (PARTITION BY name ORDER BY date, row_id) AS previous FROM {DAILY_SERIES})
        WHERE previous > 0 AND close IS NOT NULL
        UNION ALL
        SELECT row_id, name, date, daily_return, found_in_round + 1,
               abs(daily_return - avg(daily_return) OVER w) > 4 * stddev_pop(daily_return) OVER w + 1e-12
        FROM (FROM passes QUALIFY found_in_round = 0 OR bool_or(flagged) OVER (PARTITION BY name))
        WHERE NOT flagged WINDOW w AS (PARTITION BY name))
    SELECT * EXCLUDE (flagged) FROM passes WHERE flagged"""
