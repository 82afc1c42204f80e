"""Tests for the linear models and their evaluation queries, using NumPy least squares on the same data as the reference."""

import numpy as np
import pytest

from pricetide.functions.metrics import regression_scores
from pricetide.ml.linear import fit_linear
from pricetide.ml.robust import fit_least_absolute
from pricetide.ml.scaler import Scaler
from pricetide.ml.studies import FEATURE_SETS
from pricetide.plans import forecasts
from pricetide.plans.common_sql import BAR_INDICATORS, DAILY_ENRICHED, IS_COMPLETE
from pricetide.schemas import FEATURES
from pricetide.sources.tables import create_small_dataframe
from tests import brute_force
from tests.brute_force import predict_least_squares, mae, r2, rmse
from tests.support import assert_same_rows, rows_of, write_table

TOLERANCE = 1e-7


@pytest.fixture(scope="module")
def rows(awkward_dir):
    return brute_force.load_labelled_prices(awkward_dir)


@pytest.mark.parametrize("tables", ["awkward", "sf0.01"])
def test_linear_regression_forecast(spark, awkward_dir, data_root, tables):
    data_dir = awkward_dir if tables == "awkward" else str(data_root / tables)
    rows = brute_force.load_labelled_prices(data_dir)
    expected = zip(
        rows["row_id"],
        rows["is_test"],
        predict_least_squares(rows[~rows["is_test"]], rows),
        strict=True,
    )
    scored_df = forecasts.linear_regression_forecast(spark, data_dir)
    assert_same_rows(
        scored_df.select("row_id", "is_test", "prediction"), expected, TOLERANCE
    )


def test_next_day_forecast(spark, awkward_dir, rows):
    latest_rows_sql = (
        f"FROM {DAILY_ENRICHED} QUALIFY place = max(place) OVER (PARTITION BY name)"
    )
    latest_pdf = brute_force.table(awkward_dir, latest_rows_sql)
    predictions = predict_least_squares(rows[~rows["is_test"]], latest_pdf)
    expected = zip(
        latest_pdf["name"],
        latest_pdf["date"],
        latest_pdf["close"],
        predictions,
        strict=True,
    )
    assert_same_rows(
        forecasts.next_day_forecast(spark, awkward_dir), expected, TOLERANCE
    )


def test_walk_forward_backtest(spark, awkward_dir, rows):
    years = np.array([day.year for day in rows["date"]])
    expected = []
    for year in np.unique(years).tolist():
        train_pdf = rows[years < year]
        test_pdf = rows[years == year]
        if len(train_pdf) >= 100:
            predictions = predict_least_squares(train_pdf, test_pdf)
            errors = (
                mae(test_pdf, predictions),
                rmse(test_pdf, predictions),
                mae(test_pdf, test_pdf["close"]),
            )
            expected.append((year, len(train_pdf), len(test_pdf), *errors))
    assert len(expected) > 2
    assert_same_rows(
        forecasts.walk_forward_backtest(spark, awkward_dir), expected, TOLERANCE
    )


def test_cross_validation(spark, awkward_dir, rows):
    expected = []
    for fold in range(5):
        train_pdf = rows[rows["fold"] != fold]
        test_pdf = rows[rows["fold"] == fold]
        predictions = predict_least_squares(train_pdf, test_pdf)
        expected.append(
            (
                fold,
                len(train_pdf),
                len(test_pdf),
                mae(test_pdf, predictions),
                rmse(test_pdf, predictions),
                r2(test_pdf, predictions),
            )
        )
    assert_same_rows(
        forecasts.linear_cross_validation(spark, awkward_dir), expected, TOLERANCE
    )


def test_indicator_ablation(spark, awkward_dir, rows):
    train_pdf = rows[~rows["is_test"]]
    test_pdf = rows[rows["is_test"]]
    expected = []
    for name, features in FEATURE_SETS.items():
        predictions = predict_least_squares(train_pdf, test_pdf, features)
        train_rmse = rmse(
            train_pdf, predict_least_squares(train_pdf, train_pdf, features)
        )
        expected.append(
            (name, train_rmse, mae(test_pdf, predictions), rmse(test_pdf, predictions))
        )
    assert_same_rows(
        forecasts.indicator_ablation(spark, awkward_dir), expected, TOLERANCE
    )


@pytest.mark.usefixtures("as_if_huge")
def test_per_ticker_models(spark, awkward_dir, rows):
    expected = []
    for name, group in rows.groupby("name"):
        train_pdf, test_pdf = group[~group["is_test"]], group[group["is_test"]]
        if len(train_pdf) >= 60 and len(test_pdf):
            errors = (
                mae(test_pdf, predict_least_squares(train_set, test_pdf))
                for train_set in (train_pdf, rows[~rows["is_test"]])
            )
            expected.append((name, len(train_pdf), len(test_pdf), *errors))
    assert {"FLAT", "UP"} < {row[0] for row in expected}
    assert_same_rows(
        forecasts.per_ticker_linear_models(spark, awkward_dir), expected, TOLERANCE
    )


@pytest.mark.usefixtures("as_if_huge")
def test_intraday_holdout(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    bars_pdf = brute_force.table(
        data_dir,
        f"""SELECT *, ts::DATE AS day, lead(close) OVER (PARTITION BY name ORDER BY place) AS target
            FROM {BAR_INDICATORS} WHERE {IS_COMPLETE} QUALIFY target IS NOT NULL""",
    )
    days = sorted(set(bars_pdf["day"]))
    is_test = bars_pdf["day"] >= days[-(len(days) // 5)]
    expected = [
        (
            name,
            len(test_pdf),
            mae(test_pdf, predict_least_squares(bars_pdf[~is_test], test_pdf)),
            mae(test_pdf, test_pdf["close"]),
        )
        for name, test_pdf in bars_pdf[is_test].groupby("name")
    ]
    assert_same_rows(
        forecasts.intraday_linear_forecast(spark, data_dir), expected, TOLERANCE
    )


def test_least_absolute_error_fit_is_within_tolerance_of_optimal_mae(
    spark, awkward_dir, rows
):
    train_pdf = rows[~rows["is_test"]]
    ((train_count, train_mae, intercept, *weights),) = rows_of(
        forecasts.least_absolute_error_fit(spark, awkward_dir)
    )
    assert train_count == len(train_pdf)
    assert train_mae == pytest.approx(
        mae(train_pdf, intercept + train_pdf[list(FEATURES)].to_numpy(float) @ weights),
        rel=1e-9,
    )
    assert train_mae <= 1.001 * brute_force.compute_min_mae(train_pdf)


def test_fit_is_exact_with_collinear_constant_and_large_offset_features(spark):
    records = [(1e9 + x, 2.0 * x, 0.1, 3.0 * x + 1) for x in range(50)]
    df = create_small_dataframe(
        spark, records, "a double, twice double, constant double, target double"
    )
    features = ["a", "twice", "constant"]
    for model in (fit_linear(df, features), fit_least_absolute(df, features).model):
        assert model.weights["constant"] == 0
        assert_same_rows(
            model.score(df).select("prediction"), df.select("target"), 1e-6
        )


def test_fit_preserves_precision_with_nearly_collinear_features(spark):
    df = spark.range(200_000, numPartitions=1).selectExpr(
        "id", "pmod(hash(id), 500000) / 100 AS a"
    )
    df = df.selectExpr("a", "a + hash(id, 1) % 9 / 100 AS b").selectExpr(
        "*", "3 * a - 2 * b + 1 AS target"
    )
    assert fit_linear(df, ["a", "b"]).coefficients == pytest.approx(
        [1, 3, -2], abs=1e-7
    )


@pytest.mark.parametrize(
    "query",
    ["linear_regression_forecast", "next_day_forecast", "least_absolute_error_fit"],
)
def test_empty_training_set_yields_no_forecast(spark, tmp_path, awkward_records, query):
    write_table(
        tmp_path,
        "daily_prices",
        [row for row in awkward_records["daily_prices"] if row["name"] == "UP"][:1],
    )
    assert getattr(forecasts, query)(spark, str(tmp_path)).collect() == []


def test_scaler_uses_population_stddev_and_round_trips_through_save(spark, tmp_path):
    df = create_small_dataframe(
        spark, [(1.0, 0.1), (3.0, 0.1)] * 3, "varied double, constant double"
    )
    Scaler.fit(df, df.columns).save(spark, str(tmp_path / "scaler"))
    scaled_df = Scaler.load(spark, str(tmp_path / "scaler")).transform(df)
    assert_same_rows(
        scaled_df.select("varied_z", "constant_z"), [(-1.0, 0.0), (1.0, 0.0)] * 3
    )


@pytest.mark.parametrize(
    ("targets", "predictions", "scores"),
    [
        ([1, 2, 3, 6], [2, 2, 2, 4], (1.0, 1.2247448714, 0.5714285714)),
        ([0.1, 0.1, 0.1], [0.1, 0.1, 0.1], (0.0, 0.0, 1.0)),
        ([0.1, 0.1, 0.1], [1.1, 1.1, 1.1], (1.0, 1.0, 0.0)),
    ],
)
def test_regression_scores(spark, targets, predictions, scores):
    df = create_small_dataframe(
        spark,
        zip(targets, predictions, strict=True),
        "target double, prediction double",
    )
    assert_same_rows(df.agg(*regression_scores("prediction")), [scores])
