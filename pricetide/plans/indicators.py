"""Queries for simple moving averages (SMA), the relative strength index (RSI) and labels."""

from pyspark.sql import DataFrame, SparkSession

from pricetide.jobs.stores import IndicatorStore
from pricetide.operators.indicators import (
    enrich,
    rsi_by_period,
    with_changes,
    with_indicators,
    with_moving_averages,
    with_next_close,
)
from pricetide.operators.requests import indicators_as_of
from pricetide.operators.series import INTRADAY_SERIES_SPEC, Series
from pricetide.plans.common_sql import (
    BAR_INDICATORS,
    BAR_SERIES,
    DAILY_ENRICHED,
    DAILY_INDICATORS,
    DAILY_ROWS,
    DAILY_SERIES,
    IS_COMPLETE,
    MERGED_INDICATORS,
    null_non_finite_sql,
    indicators_sql,
)
from pricetide.sources.scratch import create_scratch_folder
from pricetide.sources.tables import read_table


def indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every daily price row with its 20-period SMA and 14-period RSI."""
    indicators_df = with_indicators(read_table(spark, data_dir, "daily_prices"))
    return indicators_df.select("row_id", "name", "date", "close", "sma", "rsi")


INDICATORS_SQL = f"""
    SELECT row_id, p.name, p.date, p.close, sma, rsi FROM {DAILY_ROWS} p LEFT JOIN {DAILY_INDICATORS} USING (row_id)"""


def enriched_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete daily rows with SMA and RSI, the input to the models and the dashboard."""
    return enrich(read_table(spark, data_dir, "daily_prices"))


ENRICHED_PRICES_SQL = f"SELECT row_id, date, open, high, low, close, volume, name, sma, rsi FROM {DAILY_ENRICHED}"


def intraday_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SMA and RSI over the intraday bars, which can be heavily skewed toward one ticker."""
    bars_df = read_table(spark, data_dir, "intraday_prices").filter(
        INTRADAY_SERIES_SPEC.contains()
    )
    return with_indicators(bars_df, INTRADAY_SERIES_SPEC).select(
        "bar_id", "name", "ts", "close", "sma", "rsi"
    )


INTRADAY_INDICATORS_SQL = (
    f"SELECT bar_id, name, ts, close, sma, rsi FROM {BAR_INDICATORS}"
)


def event_value_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SMA and RSI over a non-price series: each user's event values."""
    series_spec = Series(
        key="user_id", time="ts", ties=("event_id", "value"), value="value"
    )
    events_df = read_table(spark, data_dir, "events").filter(series_spec.contains())
    return with_indicators(events_df, series_spec).select(
        "event_id", "user_id", "ts", "value", "sma", "rsi"
    )


_EVENT_SERIES = f"(FROM {null_non_finite_sql('events', 'value')} WHERE user_id IS NOT NULL AND ts IS NOT NULL)"
EVENT_VALUE_INDICATORS_SQL = f"""
    SELECT event_id, user_id, ts, value, sma, rsi
    FROM {indicators_sql(_EVENT_SERIES, "ts, event_id, value NULLS LAST", key="user_id", value="value")}"""


def sma_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5-, 20-, 50- and 200-period SMAs as separate columns."""
    prices_df = read_table(spark, data_dir, "daily_prices").select(
        "row_id", "name", "date", "close"
    )
    return with_moving_averages(prices_df, (5, 20, 50, 200))


SMA_PERIODS_SQL = f"""
    SELECT row_id, name, date, close,
           avg(close) OVER (w ROWS 4 PRECEDING) AS sma_5, avg(close) OVER (w ROWS 19 PRECEDING) AS sma_20,
           avg(close) OVER (w ROWS 49 PRECEDING) AS sma_50, avg(close) OVER (w ROWS 199 PRECEDING) AS sma_200
    FROM {DAILY_SERIES} WINDOW w AS (PARTITION BY name ORDER BY date, row_id)"""


def rsi_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average gain, average loss and RSI over 7, 14 and 28 periods."""
    rsi_df = rsi_by_period(read_table(spark, data_dir, "daily_prices"), (7, 14, 28))
    return rsi_df.select(
        "row_id", "period", "name", "date", "avg_gain", "avg_loss", "rsi"
    )


RSI_PERIODS_SQL = " UNION ALL ".join(
    f"""SELECT row_id, {period} AS period, name, date, avg_gain, avg_loss, rsi
        FROM {indicators_sql(DAILY_SERIES, "date, row_id", rsi_period=period)}"""
    for period in (7, 14, 28)
)


def price_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bar-to-bar change in the intraday close, split into gain and loss."""
    changes_df = with_changes(
        read_table(spark, data_dir, "intraday_prices"), INTRADAY_SERIES_SPEC
    )
    return changes_df.select("bar_id", "name", "ts", "delta", "gain", "loss")


PRICE_DELTA_SQL = f"""
    SELECT bar_id, name, ts, delta, greatest(0, delta) AS gain, greatest(0, 0 - delta) AS loss FROM {BAR_INDICATORS}"""


def next_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each complete intraday bar with its ticker's next close."""
    labelled_df = with_next_close(
        read_table(spark, data_dir, "intraday_prices"), INTRADAY_SERIES_SPEC
    )
    return labelled_df.select("bar_id", "name", "ts", "close", "target", "target_ts")


NEXT_CLOSE_SQL = f"""
    SELECT bar_id, name, ts, close, lead(close) OVER w AS target, lead(ts) OVER w AS target_ts
    FROM {BAR_SERIES} WHERE {IS_COMPLETE}
    WINDOW w AS (PARTITION BY name ORDER BY ts, bar_id) QUALIFY target IS NOT NULL"""


def incremental_indicator_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the indicators, apply the price updates, and return only the recomputed rows."""
    store = IndicatorStore(spark, create_scratch_folder(spark, "indicators"))
    store.create(read_table(spark, data_dir, "daily_prices"))
    recomputed_df = store.refresh(read_table(spark, data_dir, "price_updates"))
    return recomputed_df.select("name", "date", "close", "sma", "rsi", "is_update")


INCREMENTAL_INDICATOR_REFRESH_SQL = f"""
    SELECT name, date, close, sma, rsi, is_update FROM {MERGED_INDICATORS}
    QUALIFY bool_or(is_update) OVER (PARTITION BY name ORDER BY date ROWS 19 PRECEDING)"""


def indicators_at_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to its ticker's close and indicators as of the request time."""
    requests_df = read_table(spark, data_dir, "ticker_requests")
    return indicators_as_of(requests_df, read_table(spark, data_dir, "intraday_prices"))


INDICATORS_AT_REQUEST_SQL = f"""
    SELECT request_id, bar_id, ts, close, sma, rsi FROM ticker_requests r
    LEFT JOIN (SELECT *, lead(ts, 1, 'infinity') OVER (PARTITION BY name ORDER BY place) AS next_ts
               FROM {BAR_INDICATORS}) b
        ON r.name = b.name AND ts <= requested_at AND requested_at < next_ts"""
