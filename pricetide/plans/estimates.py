"""Approximate queries computed from sketches."""

from pyspark.sql import DataFrame, SparkSession

from pricetide.operators import sketches
from pricetide.sources.files import join_path
from pricetide.sources.formats import publish
from pricetide.sources.scratch import create_scratch_folder
from pricetide.sources.tables import read_table


def approx_ticker_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct tickers traded per day and trailing week, using persisted daily sketches."""
    daily_sketches = sketches.daily_ticker_sketches(
        read_table(spark, data_dir, "intraday_prices")
    )
    return sketches.ticker_counts(
        publish(
            daily_sketches,
            join_path(create_scratch_folder(spark, "sketches"), "days.parquet"),
            "sketches",
        )
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of each model's absolute error, which the mean does not capture."""
    return sketches.error_quantiles(read_table(spark, data_dir, "past_predictions"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ticker's intraday close and volume percentiles, for use as validation bounds on the feed."""
    return sketches.price_quantiles(read_table(spark, data_dir, "intraday_prices"))


def approx_busiest_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which tickers account for at least 1% of the feed's rows."""
    return sketches.busiest_tickers(read_table(spark, data_dir, "intraday_prices"))
