"""Queries that backfill a streaming job from a full table and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from pricetide.ml.forecaster import Forecaster, examples
from pricetide.ml.linear import LeastSquaresEstimator
from pricetide.plans.common_sql import (
    BAR_INDICATORS,
    BAR_ROLLUP,
    BAR_SERIES,
    BARS,
    IS_COMPLETE,
    MERGED_INDICATORS,
    MODEL_ERRORS,
    indicators_sql,
)
from pricetide.plans.deliveries import JUDGED_LINES
from pricetide.schemas import LINEAR_REGRESSION
from pricetide.sources.scratch import create_scratch_folder
from pricetide.sources.tables import read_table
from pricetide.streaming.backfill import as_whole_files, backfill, in_publication_order
from pricetide.streaming.feed import (
    HourlyBars,
    LatestIndicators,
    RsiAlerts,
    TickerSummary,
)
from pricetide.streaming.ingest import CsvIngest
from pricetide.streaming.monitoring import ForecastErrors
from pricetide.streaming.updates import EnrichedUpsert, LiveForecasts

_BARS_IN_TIME = f"(FROM {BAR_SERIES} WHERE published_at <= ts + INTERVAL 10 MINUTE)"


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV files as a stream and summarize the accepted and quarantined rows per file."""
    job = CsvIngest(spark, create_scratch_folder(spark, "ingest"))
    return backfill(job, data_dir, "price_csv_lines", as_whole_files)


STREAM_CSV_INGEST_SQL = f"""
    SELECT file_name, count(*) - count(reason) AS accepted_rows, count(reason) AS rejected_rows,
           try_cast(coalesce(sum(volume) FILTER (reason IS NULL), 0) AS BIGINT) AS total_volume,
           max(date) FILTER (reason IS NULL) AS date_max
    FROM {JUDGED_LINES} GROUP BY file_name"""


def stream_ticker_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals per ticker over a feed that contains duplicate bars."""
    job = TickerSummary(spark, create_scratch_folder(spark, "summary"))
    return backfill(job, data_dir, "intraday_prices")


STREAM_TICKER_SUMMARY_SQL = f"""
    SELECT name, count(*) AS bar_count, avg(close) AS mean_close,
           try_cast(coalesce(sum(volume), 0) AS BIGINT) AS total_volume,
           max(ts) AS last_ts
    FROM {BARS} WHERE name IS NOT NULL GROUP BY name"""


def stream_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feed into hourly bars by event time, dropping bars that were published late."""
    job = HourlyBars(spark, create_scratch_folder(spark, "hours"))
    return backfill(job, data_dir, "intraday_prices", in_publication_order)


STREAM_HOURLY_BARS_SQL = f"""
    SELECT name, date_trunc('hour', ts) AS hour_start, {BAR_ROLLUP} FROM {_BARS_IN_TIME} GROUP BY 1, 2"""


def stream_latest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's latest SMA and RSI from an out-of-order feed."""
    job = LatestIndicators(spark, create_scratch_folder(spark, "latest"))
    return backfill(job, data_dir, "intraday_prices")


STREAM_LATEST_INDICATORS_SQL = f"""
    SELECT name, bar_id, ts, close, sma, rsi FROM {BAR_INDICATORS}
    QUALIFY place = max(place) OVER (PARTITION BY name)"""


def stream_rsi_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each bar on which a ticker becomes overbought or oversold, through the end of the feed."""
    job = RsiAlerts(spark, create_scratch_folder(spark, "alerts"))
    return backfill(job, data_dir, "intraday_prices", in_publication_order)


STREAM_RSI_ALERTS_SQL = f"""
    SELECT bar_id, name, ts, rsi, zone FROM {indicators_sql(_BARS_IN_TIME, "ts, bar_id")}
    QUALIFY zone <> 'neutral' AND zone <> lag(zone) OVER (PARTITION BY name ORDER BY place)"""


def stream_enriched_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of new and corrected rows into the enriched table and return its final state."""
    job = EnrichedUpsert(
        spark,
        create_scratch_folder(spark, "enriched"),
        read_table(spark, data_dir, "daily_prices"),
    )
    return backfill(job, data_dir, "price_updates")


STREAM_ENRICHED_UPSERT_SQL = f"""
    SELECT name, date, open, high, low, close, volume, sma, rsi FROM {MERGED_INDICATORS} WHERE {IS_COMPLETE}"""


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each updated ticker's next close using a linear model saved before the stream starts."""
    prices_df = read_table(spark, data_dir, "daily_prices")
    model_dir = create_scratch_folder(spark, "models")
    Forecaster.train(
        examples(prices_df), {LINEAR_REGRESSION: LeastSquaresEstimator()}
    ).save(spark, model_dir)
    job = LiveForecasts(
        spark, create_scratch_folder(spark, "forecasts"), prices_df, model_dir
    )
    return backfill(job, data_dir, "price_updates")


def stream_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error over sliding four-week windows."""
    job = ForecastErrors(spark, create_scratch_folder(spark, "errors"))
    return backfill(job, data_dir, "past_predictions")


STREAM_FORECAST_ERRORS_SQL = f"""
    SELECT model, window_start, count(*) AS row_count, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
    FROM (SELECT *, date_trunc('week', date)::DATE - unnest([0, 7, 14, 21]) AS window_start
          FROM {MODEL_ERRORS} WHERE date IS NOT NULL)
    GROUP BY model, window_start"""
