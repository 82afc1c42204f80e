"""Tests for the random forest estimator: determinism, scoring efficiency and model persistence."""

from dataclasses import replace
from itertools import product
from unittest.mock import patch

import pytest
from pyspark.errors import PythonException
from pyspark.ml import PipelineModel
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from pricetide.functions.holdout import fold_number
from pricetide.functions.metrics import mae
from pricetide.ml.forecaster import (
    Forecaster,
    examples,
    mllib_regressor,
    get_training_rows,
)
from pricetide.ml.forest import (
    ForestSettings,
    PriceForestEstimator,
    _median_price_sql,
    _log_price_sql,
    get_forest_model,
)
from pricetide.ml.linear import LeastSquaresEstimator
from pricetide.ml.trees import grow_trees
from pricetide.ml.tuning import tune_forest
from pricetide.schemas import FEATURES, PRICE_COLUMNS
from pricetide.sources.tables import read_table, create_small_dataframe
from tests import brute_force
from tests.support import (
    Stopped,
    assert_same_rows,
    get_plan_text,
    settings,
    stop_before_marking,
)

SMALL_FOREST_SETTINGS = ForestSettings(trees=4, depth=5)


@pytest.fixture(scope="module")
def awkward_rows(spark, awkward_dir):
    return examples(read_table(spark, awkward_dir, "daily_prices"))


def test_fit_is_deterministic_across_partitionings(spark, awkward_rows):
    baseline_model = PriceForestEstimator(SMALL_FOREST_SETTINGS).fit(awkward_rows)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        repartitioned_model = PriceForestEstimator(SMALL_FOREST_SETTINGS).fit(
            awkward_rows.repartition(5)
        )
    assert_same_rows(
        *(
            model.transform(awkward_rows).select("row_id", "prediction")
            for model in (baseline_model, repartitioned_model)
        )
    )


@pytest.mark.parametrize("relative", [True, False])
def test_scoring_uses_single_scan_without_shuffle(awkward_rows, relative):
    scored_df = (
        PriceForestEstimator(replace(SMALL_FOREST_SETTINGS, relative=relative))
        .fit(awkward_rows)
        .transform(awkward_rows)
    )
    assert get_plan_text(scored_df).count("FileScan") == 1
    assert "Exchange" not in get_plan_text(scored_df)
    model_mae, target_stddev = scored_df.agg(
        mae("prediction"), F.stddev("target")
    ).first()
    assert model_mae < target_stddev / 3


def test_default_forest_fits_single_training_row(spark, awkward_rows):
    single_row_df = spark.createDataFrame(awkward_rows.limit(1).toArrow())
    model = PriceForestEstimator().fit(single_row_df)
    assert_same_rows(
        model.transform(awkward_rows).select("prediction").distinct(),
        single_row_df.select("target"),
        tolerance=0,
    )
    forest = get_forest_model(model)
    assert (forest.getNumTrees, forest.getSeed(), forest.getBootstrap()) == (
        100,
        42,
        True,
    )
    assert forest.getFeatureSubsetStrategy() == "all"


def test_tuning_evaluates_candidates_on_validation_fold(awkward_rows):
    grid = {
        (row.trees, row.depth): row
        for row in tune_forest(awkward_rows, (1, 4), (3, 6), tolerance=0.1).collect()
    }
    train_df = get_training_rows(awkward_rows)
    is_validation = fold_number() == 1
    shallow_model = PriceForestEstimator(ForestSettings(trees=4, depth=3)).fit(
        train_df.where(~is_validation)
    )
    validation_df = shallow_model.transform(train_df.where(is_validation))

    assert grid[4, 3].mae == pytest.approx(
        validation_df.agg(mae("prediction")).first()[0]
    )
    assert grid[4, 3].node_count == get_forest_model(shallow_model).totalNumNodes
    within_tolerance = [row for row in grid.values() if row.mae <= 1.1 * grid[4, 6].mae]
    assert [row for row in grid.values() if row.is_chosen] == [
        min(within_tolerance, key=lambda row: row.node_count)
    ]


def test_regressors_share_train_test_split_and_round_trip_through_save(
    spark, awkward_rows, tmp_path
):
    regressors = {
        "Linear Regression": LeastSquaresEstimator(),
        "Random Forest": PriceForestEstimator(SMALL_FOREST_SETTINGS),
        "Single Tree": mllib_regressor(DecisionTreeRegressor(maxDepth=3)),
    }
    forecaster = Forecaster.train(awkward_rows, regressors)
    predictions_df = forecaster.predict(awkward_rows)
    test_pdf = predictions_df.where("is_test").toPandas()
    expected = [
        (
            name,
            awkward_rows.count() - len(test_pdf),
            len(test_pdf),
            brute_force.mae(test_pdf, test_pdf["close"]),
        )
        + tuple(
            metric(test_pdf, test_pdf[column])
            for metric in (brute_force.mae, brute_force.rmse, brute_force.r2)
        )
        for name, column in zip(regressors, predictions_df.columns[-3:], strict=True)
    ]
    assert_same_rows(
        forecaster.compare(predictions_df)
        .where(F.col("train_time") > 0)
        .drop("train_time"),
        expected,
    )

    forecaster.save(spark, str(tmp_path))
    assert {"scaler", "model_linear_regression", "model_random_forest"} < {
        path.name for path in tmp_path.iterdir()
    }
    unlabelled_df = awkward_rows.select("row_id", *FEATURES)
    assert_same_rows(
        Forecaster.load(spark, str(tmp_path)).predict(unlabelled_df),
        forecaster.predict(unlabelled_df),
        0,
    )


def test_load_fails_after_interrupted_save(spark, awkward_rows, tmp_path):
    forecaster = Forecaster.train(
        awkward_rows, {"Linear Regression": LeastSquaresEstimator()}
    )
    forecaster.save(spark, str(tmp_path))
    with stop_before_marking("manifest", "pricetide.ml.forecaster"), pytest.raises(
        Stopped
    ):
        forecaster.save(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        Forecaster.load(spark, str(tmp_path))


def test_empty_training_set_yields_no_predictions(spark, awkward_rows, tmp_path):
    Forecaster.train(awkward_rows.where("is_test")).save(spark, str(tmp_path))
    predictions_df = Forecaster.load(spark, str(tmp_path)).predict(awkward_rows)
    assert predictions_df.columns[-2:] == [
        "linear_regression_pred",
        "random_forest_pred",
    ]
    assert predictions_df.collect() == []


def test_tuning_trains_once_per_tree_count_for_all_depths(awkward_rows):
    with patch("pricetide.ml.forest.grow_trees", wraps=grow_trees) as grow_trees_spy:
        grid = tune_forest(awkward_rows, (1, 2), (1, 2, 3)).collect()
    assert grow_trees_spy.call_count == 2
    assert [(row.trees, row.node_count) for row in grid if row.depth == 1] == [
        (1, 3),
        (2, 6),
    ]
    assert len(grid) == 6


@pytest.mark.parametrize(("depth", "relative"), [(0, True), (6, True), (6, False)])
def test_vectorized_scoring_matches_mllib(awkward_rows, tmp_path, depth, relative):
    model = PriceForestEstimator(
        ForestSettings(trees=5, depth=depth, relative=relative)
    ).fit(awkward_rows)
    model.save(str(tmp_path / "model"))
    mllib_model = PipelineModel.load(str(tmp_path / "model"))
    scored_df, expected_df = (
        pipeline.transform(awkward_rows).select("row_id", "prediction")
        for pipeline in (model, mllib_model)
    )
    assert (
        get_plan_text(scored_df).count("ArrowEvalPython"),
        get_plan_text(expected_df).count("ArrowEvalPython"),
    ) == (1, 0)
    assert sorted(scored_df.collect()) == sorted(expected_df.collect())


def test_loaded_forest_uses_vectorized_scoring(spark, awkward_rows, tmp_path):
    forecaster = Forecaster.train(
        awkward_rows,
        {"Random Forest": PriceForestEstimator(ForestSettings(trees=2, depth=2))},
    )
    forecaster.save(spark, str(tmp_path))
    unlabelled_df = awkward_rows.select("row_id", *FEATURES)
    scored_df = Forecaster.load(spark, str(tmp_path)).predict(unlabelled_df)
    assert get_plan_text(scored_df).count("ArrowEvalPython") == 1
    assert sorted(scored_df.collect()) == sorted(
        forecaster.predict(unlabelled_df).collect()
    )


def test_scoring_avoids_per_row_vector_assembly_and_array_sort(awkward_rows):
    plan = get_plan_text(
        PriceForestEstimator(ForestSettings(2, 2))
        .fit(awkward_rows)
        .transform(awkward_rows)
        .select("prediction")
    )
    assert "forest_mean" in plan
    assert [
        fragment for fragment in ("UDF(", "vector", "sort_array") if fragment in plan
    ] == []


def test_deep_tree_predictions_match_mllib(awkward_rows, tmp_path):
    model = PriceForestEstimator(
        ForestSettings(trees=2, depth=11, min_leaf_rows=1)
    ).fit(awkward_rows)
    model.save(str(tmp_path / "model"))
    mllib_model = PipelineModel.load(str(tmp_path / "model"))
    assert max(tree.depth for tree in get_forest_model(mllib_model).trees) == 11
    assert_same_rows(
        *(
            pipeline.transform(awkward_rows).select("row_id", "prediction")
            for pipeline in (model, mllib_model)
        ),
        0,
    )


def test_scoring_raises_on_missing_feature(awkward_rows):
    model = PriceForestEstimator(ForestSettings(trees=2, depth=1)).fit(awkward_rows)
    for missing_value in (None, float("nan")):
        with pytest.raises(PythonException, match="missing feature"):
            model.transform(
                awkward_rows.withColumn("rsi", F.col("rsi") + missing_value)
            ).select("prediction").collect()


def test_price_level_is_upper_median_regardless_of_order(spark):
    bars_df = create_small_dataframe(
        spark,
        product((-1.0, 0.0, 2.0, 9.0), repeat=4),
        ", ".join(f"{column} double" for column in PRICE_COLUMNS),
    )
    expected_sql = _log_price_sql(f"sort_array(array({', '.join(PRICE_COLUMNS)}))[2]")
    assert_same_rows(
        bars_df.selectExpr("*", _median_price_sql()),
        bars_df.selectExpr("*", expected_sql),
        0,
    )
