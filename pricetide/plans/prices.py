"""Queries that profile, validate, sort and maintain the price tables."""

from pyspark.sql import DataFrame, SparkSession

from pricetide.functions.numbers import nullify_non_finite
from pricetide.jobs.stores import PriceStore
from pricetide.operators.bars import aggregate_daily_bars
from pricetide.operators.ordering import sort_with_position
from pricetide.operators.quality import (
    find_history_gaps,
    get_ticker_history,
    profile_columns,
    quality_by_ticker,
    summarize_tickers,
)
from pricetide.operators.series import INTRADAY_SERIES_SPEC
from pricetide.plans.common_sql import (
    BAR_ROLLUP,
    BAR_SERIES,
    BARS,
    DAILY_ROWS,
    DAILY_SERIES,
    IS_COMPLETE,
    MERGED_PRICES,
)
from pricetide.schemas import BAR_COLUMNS, TABLE_SCHEMAS
from pricetide.sources.scratch import create_scratch_folder
from pricetide.sources.tables import read_table, table_path


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the daily prices as stored: data type, missing count and distinct count per column."""
    return profile_columns(spark.read.parquet(table_path(data_dir, "daily_prices")))


TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {position} AS position,
               replace(lower(typeof(first({name}))), 'varchar', 'string') AS data_type, count(*) AS row_count,
               count(*) - count({name}) AS missing_count, count(DISTINCT {name}) AS distinct_count
        FROM {DAILY_ROWS}"""
    for position, name in enumerate(TABLE_SCHEMAS["daily_prices"].names, start=1)
)


def price_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conflicting dates and undated, duplicate, out-of-order, incomplete and implausible rows per ticker."""
    return quality_by_ticker(read_table(spark, data_dir, "daily_prices"))


PRICE_QUALITY_REPORT_SQL = f"""
    SELECT name, count(*) AS row_count, count(*) - count(date) AS undated_rows,
           count(date) - count(DISTINCT date) AS repeated_rows,
           count(DISTINCT date) FILTER (variants > 1) AS conflicting_dates,
           count(*) FILTER (date < latest_date) AS out_of_order_rows,
           count(*) FILTER (NOT ({IS_COMPLETE})) AS incomplete_rows,
           count(*) FILTER (open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 OR volume < 0 OR high < low
                            OR open > high OR open < low OR close > high OR close < low) AS implausible_rows
    FROM (
        SELECT *, max(date) OVER (PARTITION BY name ORDER BY row_id) AS latest_date,
               count(DISTINCT (open, high, low, close, volume)) OVER (PARTITION BY name, date) AS variants
        FROM {DAILY_ROWS} WHERE name IS NOT NULL)
    GROUP BY name"""


def ticker_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, mean close, total volume and date range per ticker."""
    return summarize_tickers(read_table(spark, data_dir, "daily_prices"))


TICKER_SUMMARY_SQL = f"""
    SELECT name, count(*) AS row_count, avg(close) AS mean_close,
           try_cast(coalesce(sum(volume), 0) AS BIGINT) AS total_volume,
           min(date) AS date_min, max(date) AS date_max
    FROM {DAILY_ROWS} WHERE name IS NOT NULL GROUP BY name"""


def ticker_history(
    spark: SparkSession, data_dir: str, ticker: str = "QUZOXA"
) -> DataFrame:
    """Return one ticker's intraday bars, numbered in timestamp order."""
    history_df = get_ticker_history(
        read_table(spark, data_dir, "intraday_prices"), ticker, INTRADAY_SERIES_SPEC
    )
    return history_df.select("bar_id", "position", "ts", *BAR_COLUMNS)


TICKER_HISTORY_SQL = f"""
    SELECT bar_id, row_number() OVER (ORDER BY ts NULLS LAST, bar_id) AS position, ts, open, high, low, close, volume
    FROM {BARS} WHERE name = 'QUZOXA'"""


def sort_ticker_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the daily prices by ticker and date and add a 1-based row number."""
    prices_df = nullify_non_finite(read_table(spark, data_dir, "daily_prices"))
    sorted_df = sort_with_position(prices_df, ["name", "date", "row_id"])
    return sorted_df.select("row_id", "position", "name", "date", *BAR_COLUMNS)


SORT_TICKER_DATE_SQL = f"""
    SELECT row_id, row_number() OVER (ORDER BY name NULLS LAST, date NULLS LAST, row_id) AS position,
           name, date, open, high, low, close, volume
    FROM {DAILY_ROWS} ORDER BY position"""


def trading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than five days in each ticker's history, which a next-close label would span."""
    return find_history_gaps(read_table(spark, data_dir, "daily_prices"))


TRADING_GAPS_SQL = f"""
    SELECT *, (next_date - date)::INT AS gap_days FROM (
        SELECT name, date, lead(date) OVER (PARTITION BY name ORDER BY date) AS next_date
        FROM {DAILY_SERIES} WHERE {IS_COMPLETE})
    WHERE next_date - date > 5"""


def daily_bars_from_intraday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the intraday feed into daily bars."""
    return aggregate_daily_bars(read_table(spark, data_dir, "intraday_prices"))


DAILY_BARS_FROM_INTRADAY_SQL = (
    f"SELECT name, ts::DATE AS date, {BAR_ROLLUP} FROM {BAR_SERIES} GROUP BY 1, 2"
)


def price_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected rows into the daily price store and return the merged table."""
    store = PriceStore(spark, create_scratch_folder(spark, "prices"))
    store.create(read_table(spark, data_dir, "daily_prices"))
    store.merge(read_table(spark, data_dir, "price_updates"))
    return store.read()


PRICE_UPSERT_SQL = f"SELECT * EXCLUDE (is_update) FROM {MERGED_PRICES}"
