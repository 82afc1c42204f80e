"""Train the next-close models on a delivery of price CSV files, and score later deliveries with them."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.functions.csv_fields import FieldFormats
from pricetide.functions.holdout import is_test_row
from pricetide.functions.labels import prediction_column
from pricetide.functions.signals import Periods
from pricetide.jobs.enrich import ENRICHED, load_valid_rows
from pricetide.ml.forecaster import Forecaster, Regressors
from pricetide.operators.indicators import enrich, enrich_with_target
from pricetide.operators.series import DELIVERED_SERIES_SPEC
from pricetide.sources.files import join_path
from pricetide.sources.formats import publish
from pricetide.sources.scratch import materialize

log = logging.getLogger(__name__)

MODELS = "models"
PREDICTIONS = "predictions.csv"
METRICS = "metrics.csv"
SCORES = "scores.csv"


class ForecastOutputs(NamedTuple):
    predictions: DataFrame
    metrics: DataFrame


def train_on_delivery(
    spark: SparkSession,
    source: str,
    output: str,
    regressors: Regressors | None = None,
    periods: Periods = Periods(),
    formats: FieldFormats = FieldFormats(),
) -> ForecastOutputs:
    """Write `enriched.csv`, `models`, `predictions.csv` and `metrics.csv`, replacing those of an earlier run.

    Every labelled row is scored, so that each ticker has a whole chart; `is_test` marks the rows behind the metrics.
    """
    prices = load_valid_rows(spark, source, formats)
    enriched = materialize(
        enrich_with_target(prices, DELIVERED_SERIES_SPEC, periods).withColumn(
            "is_test", is_test_row()
        )
    )
    publish(
        enriched.drop("target", "is_test"), join_path(output, ENRICHED), "enriched rows"
    )

    labelled = enriched.filter(F.col("target").isNotNull())
    forecaster = Forecaster.train(labelled, regressors, periods)
    forecaster.save(spark, join_path(output, MODELS))

    pred_columns = map(prediction_column, forecaster.models)
    scored = forecaster.predict(labelled).select(
        "line_id", "date", "name", "close", "target", *pred_columns, "is_test"
    )
    predictions = publish(scored, join_path(output, PREDICTIONS), "predictions")
    metrics = publish(forecaster.compare(predictions), join_path(output, METRICS))
    for model_metrics in metrics.collect():
        log.info(
            "%(name)s: fitted on %(train_rows)d rows in %(train_time).2f s; "
            "on %(test_rows)d test rows MAE %(mae)s, RMSE %(rmse)s, R2 %(r2)s.",
            model_metrics.asDict(),
        )
    return ForecastOutputs(predictions, metrics)


def score_delivery(
    spark: SparkSession,
    source: str,
    models: str,
    output: str,
    formats: FieldFormats = FieldFormats(),
) -> DataFrame:
    """Score every complete row with the saved `models`, using their indicator periods, and write `scores.csv`."""
    forecaster = Forecaster.load(spark, models)
    scored = forecaster.predict(
        enrich(
            load_valid_rows(spark, source, formats),
            DELIVERED_SERIES_SPEC,
            forecaster.periods,
        )
    )
    pred_columns = map(prediction_column, forecaster.models)
    return publish(
        scored.select("line_id", "name", "date", "close", *pred_columns),
        join_path(output, SCORES),
    )
