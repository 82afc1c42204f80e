"""Tests for the random forest queries, run with default settings on skewed and synthetic price data."""

import random
from datetime import date, timedelta
from unittest.mock import patch

import pandas as pd
import pyarrow.parquet as pq
import pytest

from pricetide.ml.forest import ForestSettings, PriceForestEstimator
from pricetide.plans import forecasts
from pricetide.schemas import FEATURES, PRICE_COLUMNS
from tests import brute_force
from tests.support import assert_same_rows, get_plan_text, run_sql, write_table

_SCALED_PRICES_SQL = ", ".join(
    f"{column} * if(hash(name) % 10 = 0, 1000, 1) AS {column}"
    for column in PRICE_COLUMNS
)
MARKET_SCENARIOS = {
    "as given": "FROM daily_prices",
    "a few very expensive tickers": f"SELECT * REPLACE ({_SCALED_PRICES_SQL}) FROM daily_prices",
    "a third under one name": "SELECT * REPLACE (if(hash(name) % 3 = 0, 'HOT', name) AS name) FROM daily_prices",
}


def compute_error_ratios(
    test_pdf: pd.DataFrame, prediction_col: str
) -> tuple[float, float]:
    """Return the median and mean absolute error, each relative to the naive no-change baseline."""
    assert len(test_pdf) >= 1000
    model_errors, baseline_errors = (
        (test_pdf["target"] - test_pdf[column]).abs()
        for column in (prediction_col, "close")
    )
    return (
        model_errors.median() / baseline_errors.median(),
        model_errors.mean() / baseline_errors.mean(),
    )


def write_price_csv_lines(data_dir, prices_pdf: pd.DataFrame) -> None:
    csv_lines = (
        prices_pdf.sort_values("row_id")
        .astype({"volume": "Int64"})
        .to_csv(index=False)
        .splitlines()
    )
    records = (
        {"line_id": n, "file_name": "a.csv", "line_no": n, "line_text": line}
        for n, line in enumerate(csv_lines, 1)
    )
    write_table(data_dir, "price_csv_lines", records)


@pytest.mark.parametrize("market", MARKET_SCENARIOS)
def test_forest_error_is_comparable_to_naive_baseline(
    spark, data_root, tmp_path, market
):
    pq.write_table(
        run_sql(data_root / "sf0.01", MARKET_SCENARIOS[market]),
        tmp_path / "daily_prices.parquet",
    )
    scored_pdf = (
        forecasts.random_forest_forecast(spark, str(tmp_path)).toArrow().to_pandas()
    )
    train_pdf = scored_pdf.query("not is_test")
    test_pdf = scored_pdf.query("is_test")
    assert sorted(scored_pdf["row_id"]) == sorted(
        brute_force.load_labelled_prices(tmp_path)["row_id"]
    )
    assert (
        scored_pdf["prediction"]
        .between(train_pdf["target"].min(), train_pdf["target"].max())
        .all()
    )
    assert max(compute_error_ratios(test_pdf, "prediction")) < 1.2
    assert brute_force.r2(test_pdf, test_pdf["prediction"]) > min(
        0.995, brute_force.r2(test_pdf, test_pdf["close"])
    )


@pytest.mark.parametrize("market", list(MARKET_SCENARIOS)[1:])
def test_forecast_job_forest_error_is_comparable_to_naive_baseline(
    spark, data_root, tmp_path, market
):
    write_price_csv_lines(
        tmp_path, brute_force.table(data_root / "sf0.01", MARKET_SCENARIOS[market])
    )
    scored_pdf = (
        forecasts.price_forecast_job(spark, str(tmp_path)).toArrow().to_pandas()
    )
    assert (
        max(compute_error_ratios(scored_pdf.query("is_test"), "random_forest_pred"))
        < 1.2
    )


@pytest.fixture(scope="module")
def follows_open(tmp_path_factory):
    """Write a synthetic dataset in which the next close equals the current open, and return its directory."""
    rng = random.Random(1)
    rows = []
    data_dir = tmp_path_factory.mktemp("follows_open")
    for name, base_price in (("A", 10), ("B", 400)):
        close_price = base_price
        for day_offset in range(300):
            open_price = base_price * rng.uniform(0.9, 1.1)
            high_low = {
                "high": base_price * rng.uniform(1.1, 1.2),
                "low": base_price * rng.uniform(0.8, 0.9),
            }
            day = date(2020, 1, 1) + timedelta(day_offset)
            volume = rng.randrange(999)
            rows.append(
                {
                    "name": name,
                    "date": day,
                    "open": open_price,
                    "close": close_price,
                    "volume": volume,
                    **high_low,
                }
            )
            close_price = open_price
    prices = [{**row, "row_id": row_id} for row_id, row in enumerate(rows, start=2)]
    write_table(data_dir, "daily_prices", prices)
    write_price_csv_lines(data_dir, pd.DataFrame(prices))
    return str(data_dir)


@pytest.fixture(scope="module")
def scored(spark, follows_open) -> pd.DataFrame:
    """Return labelled rows with random forest (`prediction`) and NumPy least-squares (`linear`) predictions."""
    forest_pdf = (
        forecasts.random_forest_forecast(spark, follows_open)
        .select("row_id", "prediction")
        .toArrow()
        .to_pandas()
    )
    labelled_pdf = brute_force.load_labelled_prices(follows_open).merge(forest_pdf)
    return labelled_pdf.assign(
        linear=brute_force.predict_least_squares(
            labelled_pdf.query("not is_test"), labelled_pdf
        )
    )


def test_feature_importance_ranks_predictive_feature_first(spark, follows_open, scored):
    importances = (
        forecasts.forest_feature_importance(spark, follows_open)
        .orderBy("position")
        .collect()
    )
    assert sorted(row.feature for row in importances) == sorted(FEATURES)
    assert sum(row.importance for row in importances) == pytest.approx(1)
    assert (importances[0].feature, importances[0].importance > 0.9) == ("open", True)
    test_pdf = scored.query("is_test")
    assert brute_force.mae(test_pdf, test_pdf["prediction"]) < 0.1 * brute_force.mae(
        test_pdf, test_pdf["close"]
    )


def test_compare_models_matches_individual_model_metrics(spark, follows_open, scored):
    test_pdf = scored.query("is_test")
    expected = [
        (
            name,
            len(scored) - len(test_pdf),
            len(test_pdf),
            brute_force.mae(test_pdf, test_pdf["close"]),
        )
        + tuple(
            metric(test_pdf, test_pdf[column])
            for metric in (brute_force.mae, brute_force.rmse, brute_force.r2)
        )
        for name, column in (
            ("Linear Regression", "linear"),
            ("Random Forest", "prediction"),
        )
    ]
    assert_same_rows(
        forecasts.compare_models(spark, follows_open).drop("train_time"), expected, 1e-7
    )


def test_saved_models_reproduce_predictions_on_csv_delivery(
    spark, follows_open, scored
):
    predictions_pdf = (
        forecasts.saved_model_scoring(spark, follows_open)
        .toArrow()
        .to_pandas()
        .set_index("line_id")
    )
    assert len(predictions_pdf) == len(scored) + 2
    matched_pdf = predictions_pdf.loc[scored["row_id"]]
    assert matched_pdf["random_forest_pred"].tolist() == scored["prediction"].tolist()
    assert matched_pdf["linear_regression_pred"].tolist() == pytest.approx(
        scored["linear"].tolist(), abs=1e-7
    )


def test_report_includes_per_ticker_mae_for_both_models(spark, follows_open, scored):
    expected = [
        (
            name,
            len(group),
            brute_force.mae(group, group["linear"]),
            brute_force.mae(group, group["prediction"]),
        )
        + (min(group["date"]), max(group["date"]))
        for name, group in scored.groupby("name")
    ]
    assert_same_rows(
        forecasts.prices_to_report_job(spark, follows_open), expected, 1e-7
    )


def test_tuning_selects_smallest_forest_within_tolerance(spark, follows_open, scored):
    grid = {
        (row.trees, row.depth): row
        for row in forecasts.forest_tuning(spark, follows_open).collect()
    }
    largest_candidate = grid[100, 8]
    assert {row.validation_rows for row in grid.values()} == {sum(scored["fold"] == 1)}
    assert (grid[5, 2].node_count, largest_candidate.mae_ratio) == (5 * 7, 1)
    assert grid[100, 2].mae > 2 * largest_candidate.mae
    within_tolerance = [
        row for row in grid.values() if row.mae <= 1.02 * largest_candidate.mae
    ]
    assert [row for row in grid.values() if row.is_chosen] == [
        min(within_tolerance, key=lambda row: row.node_count)
    ]


def test_compare_models_scores_only_test_rows_in_single_vectorized_pass(
    spark, follows_open
):
    regressors = {
        "Random Forest": PriceForestEstimator(ForestSettings(trees=2, depth=2))
    }
    with patch("pricetide.ml.forecaster.default_regressors", return_value=regressors):
        _, *child_plans = get_plan_text(
            forecasts.compare_models(spark, follows_open)
        ).split("ArrowEvalPython")
    assert len(child_plans) == 1
    assert "EqualTo(is_test,true)" in child_plans[0]
