"""Evaluation of the linear forecast: backtests, cross-validation, feature ablation and per-ticker fits.

Each study computes the moments for all its models at once and then scores them together, so adding models does not
add passes over the data. Inputs should be labelled, materialized DataFrames.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate, combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions.holdout import fold_number
from pricetide.functions.metrics import FIT_TOLERANCE, mae, regression_scores, rmse
from pricetide.ml.forecaster import get_training_rows
from pricetide.ml.linear import (
    LinearFit,
    apply_coefficients,
    fit_linear,
    fit_linear_per_key,
)
from pricetide.ml.moments import Moments, compute_moments, compute_moments_by_group
from pricetide.operators.skew import skew_aware_join
from pricetide.schemas import BAR_COLUMNS, FEATURES
from pricetide.sources.tables import create_small_dataframe

FEATURE_SETS = {
    "close": ("close",),
    "prices": BAR_COLUMNS,
    "prices_sma": (*BAR_COLUMNS, "sma"),
    "prices_rsi": (*BAR_COLUMNS, "rsi"),
    "all": FEATURES,
}

_COLUMNS = (*FEATURES, "target")


def compute_correlations(df: DataFrame) -> DataFrame:
    """Compute the pairwise Pearson correlations of the features and the target."""
    moments = compute_moments(df, _COLUMNS)
    pairs = [
        (a, b, moments.rows, moments.correlation(a, b))
        for a, b in combinations(sorted(_COLUMNS), 2)
    ]
    return create_small_dataframe(
        df.sparkSession,
        pairs,
        "column_a string, column_b string, row_count long, correlation double",
    )


def _score_groups(
    df: DataFrame, group_col: str, train_moments: Mapping[int, Moments]
) -> DataFrame:
    """Score each group with a model fitted on its `train_moments`. Groups (years or folds) are few enough to broadcast."""
    fits = [
        (group, moments.rows, LinearFit.from_moments(moments).coefficients)
        for group, moments in train_moments.items()
    ]
    models_df = create_small_dataframe(
        df.sparkSession,
        fits,
        f"{group_col} int, train_rows long, coefficients array<double>",
    )
    return (
        df.join(F.broadcast(models_df), group_col)
        .withColumn("prediction", apply_coefficients("coefficients"))
        .groupBy(group_col, "train_rows")
        .agg(
            F.count("*").alias("test_rows"),
            *regression_scores("prediction", FIT_TOLERANCE),
            mae("close").alias("naive_mae"),
        )
    )


def walk_forward_validate(df: DataFrame, min_train_rows: int = 100) -> DataFrame:
    """Score each `year` with a model trained only on earlier years. A random split would leak future data."""
    df = df.withColumn("year", F.year("date"))
    moments_by_year = compute_moments_by_group(df, "year", _COLUMNS)
    prior_moments = zip(
        list(moments_by_year)[1:], accumulate(moments_by_year.values()), strict=False
    )
    return _score_groups(
        df,
        "year",
        {
            year: moments
            for year, moments in prior_moments
            if moments.rows >= min_train_rows
        },
    )


def cross_validate(df: DataFrame, num_folds: int = 5) -> DataFrame:
    """Score each `fold` with a model trained on the other folds."""
    df = df.withColumn("fold", fold_number(num_folds))
    moments_by_fold = compute_moments_by_group(df, "fold", _COLUMNS)
    train_moments = {
        fold: [moments for other, moments in moments_by_fold.items() if other != fold]
        for fold in moments_by_fold
    }
    return _score_groups(
        df,
        "fold",
        {
            fold: reduce(operator.add, parts)
            for fold, parts in train_moments.items()
            if parts
        },
    )


def evaluate_time_holdout(
    df: DataFrame, time_col: str, test_percent: int = 20
) -> DataFrame:
    """Train on earlier days and return each ticker's `mae` and `naive_mae` on the last `test_percent` of days."""
    df = df.withColumn("day", F.unix_date(F.col(time_col).cast("date")))
    days = F.sort_array(F.collect_set("day"), asc=False)
    last_train_day = df.agg(
        F.get(days, (F.size(days) * test_percent / 100).cast("int"))
    ).collect()[0][0]
    is_train = F.col("day") <= F.lit(last_train_day)
    return (
        fit_linear(df.filter(is_train))
        .score(df.filter(~is_train))
        .groupBy("name")
        .agg(
            F.count("*").alias("test_rows"),
            mae("prediction").alias("mae"),
            mae("close").alias("naive_mae"),
        )
    )


def run_feature_ablation(
    df: DataFrame, feature_sets: Mapping[str, Sequence[str]] = FEATURE_SETS
) -> DataFrame:
    """Fit one model per `feature_set` and return its training RMSE, test MAE and test RMSE."""
    moments = compute_moments(get_training_rows(df), _COLUMNS)
    is_test = F.col("is_test")
    scores = []
    for name, features in feature_sets.items():
        prediction = LinearFit.from_moments(moments, features).prediction()
        scores.append(
            F.struct(
                F.lit(name).alias("feature_set"),
                rmse(F.when(~is_test, prediction)).alias("train_rmse"),
                mae(F.when(is_test, prediction)).alias("mae"),
                rmse(F.when(is_test, prediction)).alias("rmse"),
            )
        )
    return (
        df.agg(F.array(*scores).alias("scores"))
        .select(F.inline("scores"))
        .filter(F.lit(moments.rows > 0))
    )


def compare_per_ticker_with_global(
    df: DataFrame, min_train_rows: int = 60
) -> DataFrame:
    """Return the test MAE of the per-ticker and global models for each ticker with enough training rows."""
    train_df = get_training_rows(df)
    global_model = fit_linear(train_df)
    ticker_models_df = fit_linear_per_key(train_df, "name").filter(
        F.col("train_rows") >= min_train_rows
    )
    return (
        skew_aware_join(df.filter("is_test"), ticker_models_df, "name")
        .groupBy("name", "train_rows")
        .agg(
            F.count("*").alias("test_rows"),
            mae(apply_coefficients("coefficients")).alias("own_mae"),
            mae(global_model.prediction()).alias("shared_mae"),
        )
    )
