"""Queries for preparing training data and for training and evaluating the next-close models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.functions.holdout import is_test_row
from pricetide.jobs.end_to_end import prices_to_report
from pricetide.jobs.forecast import score_delivery, train_on_delivery
from pricetide.ml import studies
from pricetide.ml.forecaster import (
    Forecaster,
    examples,
    store_split,
    get_training_rows,
    with_prediction,
)
from pricetide.ml.forest import PriceForestEstimator, feature_importances
from pricetide.ml.linear import fit_linear
from pricetide.ml.robust import fit_least_absolute
from pricetide.ml.scaler import Z_FEATURES, Scaler
from pricetide.ml.tuning import tune_forest
from pricetide.operators.indicators import (
    enrich_with_target,
    build_labelled_rows,
    with_next_close,
)
from pricetide.operators.series import INTRADAY_SERIES_SPEC
from pricetide.plans.common_sql import DAILY_LABELLED
from pricetide.schemas import FEATURES
from pricetide.sources.files import join_path
from pricetide.sources.scratch import materialize, create_scratch_folder
from pricetide.sources.tables import read_table, create_small_dataframe, table_path


def _load_labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_labelled_rows(read_table(spark, data_dir, "daily_prices"))


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return examples(read_table(spark, data_dir, "daily_prices"))


def price_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecast job on the input CSV files and return the predictions it wrote."""
    source_path = table_path(data_dir, "price_csv_lines")
    return train_on_delivery(
        spark, source_path, create_scratch_folder(spark, "forecast")
    ).predictions


def prices_to_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on the daily prices and return the error per ticker and model."""
    return prices_to_report(
        spark,
        table_path(data_dir, "daily_prices"),
        create_scratch_folder(spark, "report"),
    )


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven features and the next-close label used to train the models."""
    return _load_labelled_rows(spark, data_dir).select(
        "row_id", "name", "date", *FEATURES, "target"
    )


TRAINING_TABLE_SQL = (
    f"SELECT row_id, name, date, {', '.join(FEATURES)}, target FROM {DAILY_LABELLED}"
)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the features to z-scores and save the scaler, which scoring must reuse."""
    labelled_df = materialize(
        _load_labelled_rows(spark, data_dir).select("row_id", *FEATURES, "target")
    )
    scaler = Scaler.fit(labelled_df)
    scaler.save(spark, join_path(create_scratch_folder(spark, "models"), "scaler"))
    return scaler.transform(labelled_df).select("row_id", *Z_FEATURES, "target")


_Z_SCORES = ", ".join(
    f"coalesce(({name} - avg({name}) OVER ()) / nullif(stddev_pop({name}) OVER (), 0), 0) AS {name}_z"
    for name in FEATURES
)
STANDARDIZE_FEATURES_SQL = f"SELECT row_id, {_Z_SCORES}, target FROM {DAILY_LABELLED}"


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign about 20% of the labelled rows to the test set."""
    return store_split(
        with_next_close(read_table(spark, data_dir, "daily_prices")).select(
            "row_id", "name", "date"
        )
    )


TRAIN_TEST_SPLIT_SQL = f"""
    SELECT row_id, name, date, ('0x' || md5('42|' || name || '|' || date)[:8])::BIGINT % 100 < 20 AS is_test
    FROM {DAILY_LABELLED}"""


def linear_regression_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one least-squares model across all tickers and score every labelled row."""
    examples_df = _load_examples(spark, data_dir)
    scored_df = fit_linear(get_training_rows(examples_df)).score(examples_df)
    return scored_df.select("row_id", "name", "date", "target", "is_test", "prediction")


def random_forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one random forest across all tickers and score every labelled row."""
    examples_df = _load_examples(spark, data_dir)
    model = (
        None
        if get_training_rows(examples_df).isEmpty()
        else PriceForestEstimator().fit(get_training_rows(examples_df))
    )
    return with_prediction(examples_df, model).select(
        "row_id", "name", "date", "close", "target", "is_test", "prediction"
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test errors and fit times of both regressors on the same split."""
    examples_df = _load_examples(spark, data_dir)
    forecaster = Forecaster.train(examples_df)
    # Filter first: Spark can't push predicates below vector assembly, so it would score rows that no metric uses.
    return forecaster.compare(forecaster.predict(examples_df.filter("is_test")))


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save models on the daily prices, then reload them to score the input CSV files."""
    output_dir = create_scratch_folder(spark, "scoring")
    Forecaster.train(_load_examples(spark, data_dir)).save(
        spark, join_path(output_dir, "models")
    )
    return score_delivery(
        spark,
        table_path(data_dir, "price_csv_lines"),
        join_path(output_dir, "models"),
        output_dir,
    )


def next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each ticker's next close from its latest complete row, which has no label yet."""
    enriched_df = materialize(
        enrich_with_target(read_table(spark, data_dir, "daily_prices"))
    )
    is_latest = F.col("target").isNull()
    model = fit_linear(enriched_df.filter(~is_latest & ~is_test_row()))
    return model.score(enriched_df.filter(is_latest)).select(
        "name", "date", "close", "prediction"
    )


def intraday_linear_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model on the feed's earlier days and return each ticker's next-bar error on the final days."""
    bars_df = build_labelled_rows(
        read_table(spark, data_dir, "intraday_prices"), INTRADAY_SERIES_SPEC
    )
    dated_bars_df = bars_df.select(
        "name", F.col("ts").cast("date").alias("date"), *FEATURES, "target"
    )
    return studies.evaluate_time_holdout(materialize(dated_bars_df), "date")


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the features and the label to reveal collinearity."""
    return studies.compute_correlations(
        materialize(_load_labelled_rows(spark, data_dir).select(*FEATURES, "target"))
    )


FEATURE_CORRELATION_SQL = f"WITH labelled AS MATERIALIZED {DAILY_LABELLED} " + " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS row_count,
               CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
        FROM labelled"""
    for a in (*FEATURES, "target")
    for b in (*FEATURES, "target")
    if a < b
)


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest of the linear model, predicting each year from earlier years only."""
    metrics_df = studies.walk_forward_validate(
        materialize(
            _load_labelled_rows(spark, data_dir).select("date", *FEATURES, "target")
        )
    )
    return metrics_df.select(
        "year", "train_rows", "test_rows", "mae", "rmse", "naive_mae"
    )


def linear_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation of the linear model and return the metrics per fold."""
    metrics_df = studies.cross_validate(
        materialize(_load_labelled_rows(spark, data_dir).drop("row_id"))
    )
    return metrics_df.select("fold", "train_rows", "test_rows", "mae", "rmse", "r2")


def per_ticker_linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-ticker linear models with the global model."""
    return studies.compare_per_ticker_with_global(_load_examples(spark, data_dir))


def indicator_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much SMA and RSI improve a linear model trained on raw price features."""
    return studies.run_feature_ablation(_load_examples(spark, data_dir))


def least_absolute_error_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of the linear model that minimizes MAE on the training set."""
    train_df = (
        _load_labelled_rows(spark, data_dir)
        .filter(~is_test_row())
        .select(*FEATURES, "target")
    )
    fit = fit_least_absolute(materialize(train_df))
    weights_ddl = ", ".join(f"{name}_weight double" for name in FEATURES)
    records = [(fit.model.train_rows, fit.mae, *fit.model.coefficients)] if fit else []
    return create_small_dataframe(
        spark,
        records,
        f"train_rows long, train_mae double, intercept double, {weights_ddl}",
    )


def forest_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forests with fewer and shallower trees by validation error and size; pick the smallest acceptable one."""
    return tune_forest(_load_examples(spark, data_dir))


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by random forest importance (share of total variance reduction)."""
    train_df = get_training_rows(_load_examples(spark, data_dir))
    importances = (
        {}
        if train_df.isEmpty()
        else feature_importances(PriceForestEstimator().fit(train_df))
    )
    ranked_features = enumerate(
        sorted(importances, key=importances.get, reverse=True), start=1
    )
    records = [(name, rank, importances[name]) for rank, name in ranked_features]
    return create_small_dataframe(
        spark, records, "feature string, position int, importance double"
    )
