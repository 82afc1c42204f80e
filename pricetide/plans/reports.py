"""Queries on stored predictions: dashboard tables and model error analysis."""

from pyspark.sql import DataFrame, SparkSession

from pricetide.functions.signals import Tickers, matches_tickers
from pricetide.jobs.dashboard import publish_dashboard
from pricetide.operators import reports
from pricetide.operators.indicators import enrich
from pricetide.operators.requests import (
    with_availability,
    build_indicator_charts,
    build_requested_charts,
)
from pricetide.plans.common_sql import DAILY_ENRICHED, MODEL_ERRORS, PREDICTIONS
from pricetide.sources.files import join_path
from pricetide.sources.formats import write_parquet
from pricetide.sources.scratch import create_scratch_folder
from pricetide.sources.tables import read_table, table_path


def ticker_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted tickers that have predictions, with their total count, for a ticker selector."""
    return reports.list_tickers(read_table(spark, data_dir, "past_predictions"))


TICKER_LIST_SQL = """
    SELECT name, row_number() OVER (ORDER BY name) AS position, count(*) OVER () AS ticker_count
    FROM past_predictions WHERE name IS NOT NULL GROUP BY name"""


def ticker_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each request's ticker has predictions and indicators."""
    requests_df = read_table(spark, data_dir, "ticker_requests").select(
        "request_id", "name"
    )
    predictions_df = read_table(spark, data_dir, "past_predictions")
    availability_df = with_availability(
        requests_df, predictions_df, read_table(spark, data_dir, "daily_prices")
    )
    return availability_df.select(
        "request_id", "name", "has_predictions", "has_indicators"
    )


TICKER_EXISTS_SQL = f"""
    SELECT request_id, name, EXISTS (FROM past_predictions p WHERE p.name = r.name) AS has_predictions,
           EXISTS (FROM {DAILY_ENRICHED} e WHERE e.name = r.name) AS has_indicators
    FROM ticker_requests r"""


def ticker_kpis(
    spark: SparkSession, data_dir: str, ticker: Tickers = None
) -> DataFrame:
    """Return each ticker's row count, MAE per model and date range."""
    return reports.kpis_by_ticker(
        read_table(spark, data_dir, "past_predictions").filter(matches_tickers(ticker))
    )


TICKER_KPIS_SQL = f"""
    SELECT name, count(*) AS data_points, avg(abs(target - linear_regression_pred)) AS linear_regression_mae,
           avg(abs(target - random_forest_pred)) AS random_forest_mae, min(date) AS date_min, max(date) AS date_max
    FROM {PREDICTIONS} WHERE name IS NOT NULL GROUP BY name"""


def dashboard_report_job(
    spark: SparkSession, data_dir: str, ticker: Tickers = None
) -> DataFrame:
    """Write the enriched daily prices, publish the dashboard tables, and return the KPI cards."""
    output_dir = create_scratch_folder(spark, "dashboard")
    enriched_path = join_path(output_dir, "enriched.parquet")
    write_parquet(
        enrich(
            read_table(spark, data_dir, "daily_prices").filter(matches_tickers(ticker))
        ),
        enriched_path,
    )
    return publish_dashboard(
        spark,
        table_path(data_dir, "past_predictions"),
        enriched_path,
        output_dir,
        ticker,
    ).cards


DASHBOARD_REPORT_JOB_SQL = f"""
    SELECT name, row_number() OVER (ORDER BY name) AS position, format('{{:,}}', data_points) AS data_points,
           printf('$%.2f', linear_regression_mae) AS linear_regression_mae,
           printf('$%.2f', random_forest_mae) AS random_forest_mae, date_min || ' to ' || date_max AS date_range,
           (SELECT count(*) FROM {DAILY_ENRICHED} e WHERE e.name = k.name) AS indicator_points
    FROM ({TICKER_KPIS_SQL}) k"""


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE and R2 per model on the test and training sets."""
    return reports.scores_by_split(read_table(spark, data_dir, "past_predictions"))


REGRESSION_METRICS_SQL = f"""
    SELECT model, is_test, count(*) AS row_count, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
           CASE WHEN min(target) = max(target) THEN (mae = 0)::DOUBLE
                ELSE 1 - sum(miss * miss) / (count(*) * var_pop(target)) END AS r2
    FROM {MODEL_ERRORS} WHERE is_test IS NOT NULL GROUP BY model, is_test"""


def actual_vs_predicted(
    spark: SparkSession, data_dir: str, ticker: Tickers = None
) -> DataFrame:
    """Return chart points for the actual and predicted next close per ticker."""
    points_df = reports.forecast_chart_points(
        read_table(spark, data_dir, "past_predictions").filter(matches_tickers(ticker))
    )
    return points_df.select("row_id", "series", "name", "position", "date", "value")


ACTUAL_VS_PREDICTED_SQL = f"""
    SELECT row_id, unnest(['Actual (Next Day)', 'Linear Regression', 'Random Forest']) AS series, name, position, date,
           unnest([target, linear_regression_pred, random_forest_pred]) AS value
    FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY date NULLS LAST, row_id) AS position
          FROM {PREDICTIONS} WHERE name IS NOT NULL)"""


def indicator_series(
    spark: SparkSession, data_dir: str, ticker: Tickers = None
) -> DataFrame:
    """Return close, SMA and RSI chart points for the given tickers, defaulting to those in ticker_requests."""
    prices_df, requests_df = (
        read_table(spark, data_dir, name)
        for name in ("daily_prices", "ticker_requests")
    )
    points_df = (
        build_requested_charts(prices_df, requests_df)
        if ticker is None
        else build_indicator_charts(prices_df.filter(matches_tickers(ticker)))
    )
    return points_df.select("row_id", "name", "position", "date", "close", "sma", "rsi")


INDICATOR_SERIES_SQL = f"""
    SELECT row_id, name, row_number() OVER (PARTITION BY name ORDER BY place) AS position, date, close, sma, rsi
    FROM {DAILY_ENRICHED} WHERE name IN (SELECT name FROM ticker_requests)"""


def model_vs_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both models with a naive no-change baseline for each ticker."""
    return reports.compare_with_naive(read_table(spark, data_dir, "past_predictions"))


MODEL_VS_NAIVE_SQL = f"""
    SELECT name, count(*) AS test_rows, avg(abs(target - close)) AS naive_mae,
           avg(abs(target - linear_regression_pred)) AS linear_regression_mae,
           avg(abs(target - random_forest_pred)) AS random_forest_mae,
           CASE WHEN naive_mae <= least(linear_regression_mae, random_forest_mae) + 1e-9 THEN 'Naive'
                WHEN linear_regression_mae <= random_forest_mae + 1e-9 THEN 'Linear Regression'
                ELSE 'Random Forest' END AS best,
           count(*) FILTER (sign(linear_regression_pred - close) = sign(target - close)) AS linear_regression_hits,
           count(*) FILTER (sign(random_forest_pred - close) = sign(target - close)) AS random_forest_hits
    FROM {PREDICTIONS}
    WHERE is_test AND name IS NOT NULL AND close + target + linear_regression_pred + random_forest_pred IS NOT NULL
    GROUP BY name"""


def monthly_error_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's monthly test error and bias to show when it needs retraining."""
    return reports.error_by_month(read_table(spark, data_dir, "past_predictions"))


MONTHLY_ERROR_DRIFT_SQL = f"""
    SELECT *, mae - lag(mae) OVER (PARTITION BY model ORDER BY month) AS mae_change FROM (
        SELECT model, date_trunc('month', date)::DATE AS month, count(*) AS row_count,
               avg(abs(miss)) AS mae, avg(miss) AS bias
        FROM {MODEL_ERRORS} WHERE is_test AND date IS NOT NULL GROUP BY 1, 2)"""


def price_band_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's test error by price band, since high-priced tickers dominate errors in dollars."""
    return reports.error_by_price_band(read_table(spark, data_dir, "past_predictions"))


PRICE_BAND_ERRORS_SQL = f"""
    SELECT model, list_max([x FOR x IN [0, 5, 20, 100, 500] IF x < close])::DOUBLE AS close_above,
           count(*) AS row_count, avg(abs(miss)) AS mae, avg(abs(target - close)) AS naive_mae,
           sum(abs(miss)) / sum(close) AS relative_error
    FROM {MODEL_ERRORS} WHERE is_test AND close > 0 GROUP BY 1, 2"""


def worst_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest absolute errors per ticker and model."""
    largest_errors_df = reports.find_largest_errors(
        read_table(spark, data_dir, "past_predictions")
    )
    return largest_errors_df.select(
        "name",
        "model",
        "position",
        "row_id",
        "date",
        "target",
        "prediction",
        "abs_error",
    )


WORST_FORECASTS_SQL = f"""
    SELECT name, model,
           row_number() OVER (PARTITION BY name, model ORDER BY round(abs(miss), 9) DESC, row_id)::INT AS position,
           row_id, date, target, prediction, abs(miss) AS abs_error
    FROM {MODEL_ERRORS} WHERE name IS NOT NULL QUALIFY position <= 5"""
