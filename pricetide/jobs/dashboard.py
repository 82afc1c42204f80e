"""Publish the dashboard tables: KPI cards for the ticker selector, and two chart series per ticker.

Chart tables are sorted by ticker and date, so readers can skip row groups when filtering by ticker.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.functions.labels import prediction_column
from pricetide.functions.numbers import nullify_non_finite
from pricetide.functions.signals import Tickers, matches_tickers
from pricetide.operators.cuts import ascending_nulls_last
from pricetide.operators.reports import format_kpi_cards
from pricetide.operators.skew import skew_aware_join
from pricetide.schemas import ENRICHED_SCHEMA, MODEL_NAMES, PREDICTIONS_SCHEMA
from pricetide.sources.files import join_path
from pricetide.sources.formats import publish, read_optional

log = logging.getLogger(__name__)

CARDS = "cards.parquet"
FORECAST_CHART = "forecast_chart.parquet"
INDICATOR_CHART = "indicator_chart.parquet"


class MissingPredictionsError(RuntimeError):
    """Raised when no predictions are available. The forecast job must run first."""


class DashboardOutputs(NamedTuple):
    cards: DataFrame
    forecast_chart: DataFrame
    indicator_chart: DataFrame


def publish_dashboard(
    spark: SparkSession,
    predictions: str,
    enriched: str,
    output: str,
    ticker: Tickers = None,
) -> DashboardOutputs:
    """Write the three dashboard tables for all tickers with predictions, optionally filtered by `ticker`."""
    forecasts = read_optional(spark, predictions, PREDICTIONS_SCHEMA).rows
    if forecasts.isEmpty():
        raise MissingPredictionsError(
            f"There are no predictions in {predictions}. Run the forecast job first."
        )
    indicators, found = read_optional(spark, enriched, ENRICHED_SCHEMA)
    if not found:
        log.warning(
            "There are no enriched prices in %s, so the indicator charts stay empty.",
            enriched,
        )

    ticker_filter = F.col("name").isNotNull() & matches_tickers(ticker)

    def build_chart(df: DataFrame, *series_columns: str) -> DataFrame:
        columns = ["name", "date", *series_columns]
        # Use the partition id as the last sort key to avoid skew when many rows are identical.
        return nullify_non_finite(df.filter(ticker_filter).select(*columns)).orderBy(
            *ascending_nulls_last(columns), F.spark_partition_id()
        )

    cards = publish(
        format_kpi_cards(forecasts, indicators, tickers=ticker),
        join_path(output, CARDS),
        "tickers",
    )
    matched_indicators = skew_aware_join(
        indicators.filter(ticker_filter), cards.select("name"), "name", "left_semi"
    )
    return DashboardOutputs(
        cards,
        publish(
            build_chart(forecasts, "target", *map(prediction_column, MODEL_NAMES)),
            join_path(output, FORECAST_CHART),
        ),
        publish(
            build_chart(matched_indicators, "close", "sma", "rsi"),
            join_path(output, INDICATOR_CHART),
        ),
    )
