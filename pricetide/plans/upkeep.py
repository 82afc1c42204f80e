"""Maintenance queries for stored data and models: refresh, repair, compaction and validation."""

from pyspark.sql import DataFrame, SparkSession

from pricetide.functions.csv_fields import ISO_DAY, FieldFormats
from pricetide.functions.holdout import is_test_row
from pricetide.jobs.compaction import compact_store
from pricetide.jobs.enrich import load_valid_rows
from pricetide.jobs.period_search import search_periods
from pricetide.jobs.refresh import refresh_reports
from pricetide.jobs.replay import replay_quarantine
from pricetide.ml.drift import measure_drift
from pricetide.operators.indicators import enrich, build_labelled_rows
from pricetide.operators.series import DELIVERED_SERIES_SPEC
from pricetide.operators.splits import adjust_for_splits, reconcile_splits
from pricetide.schemas import BAR_COLUMNS
from pricetide.sources.scratch import create_scratch_folder
from pricetide.sources.tables import read_table, table_path


def daily_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every ticker's report, apply the price updates, and return the published metrics."""
    updates_path, prices_path = (
        table_path(data_dir, name) for name in ("price_updates", "daily_prices")
    )
    return refresh_reports(
        spark, create_scratch_folder(spark, "reports"), updates_path, prices_path
    )


def period_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search nine pairs of indicator periods, save the best, and return the linear model's errors for each."""
    return search_periods(
        spark,
        table_path(data_dir, "daily_prices"),
        create_scratch_folder(spark, "periods"),
    )


def quarantine_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay quarantined lines, allowing US dates, thousands separators and dollar signs; return each outcome."""
    formats = FieldFormats(dates=(ISO_DAY, "MM/dd/yyyy"), thousands=True, currency="$")
    return replay_quarantine(
        spark,
        create_scratch_folder(spark, "delivery"),
        formats,
        table_path(data_dir, "price_csv_lines"),
    )


def store_compaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed to a store, compact it, and return before and after statistics per trading day."""
    return compact_store(
        spark,
        create_scratch_folder(spark, "feed"),
        source=table_path(data_dir, "intraday_prices"),
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between the training set and the input CSV files."""
    train_df = build_labelled_rows(read_table(spark, data_dir, "daily_prices")).filter(
        ~is_test_row()
    )
    return measure_drift(
        train_df,
        enrich(
            load_valid_rows(spark, table_path(data_dir, "price_csv_lines")),
            DELIVERED_SERIES_SPEC,
        ),
    )


def split_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust the daily prices to remove discontinuities caused by recorded stock splits."""
    prices_df, splits_df = (
        read_table(spark, data_dir, name) for name in ("daily_prices", "stock_splits")
    )
    return adjust_for_splits(prices_df, splits_df).select(
        "row_id", "name", "date", *BAR_COLUMNS, "factor"
    )


def split_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile recorded stock splits with outliers, reporting detected and missed splits and unexplained outliers."""
    return reconcile_splits(
        read_table(spark, data_dir, "daily_prices"),
        read_table(spark, data_dir, "stock_splits"),
    )
