"""Train, evaluate, save, load and apply the scaler and the regressors as a single unit."""

import logging
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel, Predictor
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pricetide.functions.holdout import is_test_row
from pricetide.functions.labels import prediction_column, slugify
from pricetide.functions.metrics import FIT_TOLERANCE, mae, regression_scores
from pricetide.functions.signals import Periods
from pricetide.ml.forest import PriceForestEstimator, with_batch_scoring
from pricetide.ml.linear import LeastSquaresEstimator
from pricetide.ml.scaler import Z_FEATURES, Scaler
from pricetide.operators.indicators import build_labelled_rows
from pricetide.operators.series import DAILY_SERIES_SPEC, Series
from pricetide.schemas import LINEAR_REGRESSION, RANDOM_FOREST
from pricetide.sources.files import join_path, read_completion_marker, mark_finished
from pricetide.sources.formats import write_parquet
from pricetide.sources.scratch import materialize_with_metrics
from pricetide.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)

_MANIFEST_SCHEMA = (
    "name string, fit_seconds double, train_rows long, sma_period int, rsi_period int"
)

# Estimators by model name. Each fits `target` on the features or their z-scores, and its model adds `prediction`.
Regressors = Mapping[str, Estimator]


def default_regressors() -> dict[str, Estimator]:
    return {
        LINEAR_REGRESSION: LeastSquaresEstimator(),
        RANDOM_FOREST: PriceForestEstimator(),
    }


def mllib_regressor(regressor: Predictor) -> Estimator:
    """Wrap an MLlib regressor in a pipeline that fits `target` on the z-scores, for use in `Regressors`."""
    estimator = (
        regressor.copy()
        .setFeaturesCol("features")
        .setLabelCol("target")
        .setPredictionCol("prediction")
    )
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(Z_FEATURES), outputCol="features"),
            estimator,
        ]
    )


def store_split(labelled_df: DataFrame) -> DataFrame:
    """Add `is_test`, materialize the result for reuse in fitting and scoring, and log the train and test row counts."""
    split_df, counts = materialize_with_metrics(
        labelled_df.withColumn("is_test", is_test_row()),
        train=F.count_if(~F.col("is_test")),
        test=F.count_if("is_test"),
    )
    log.info(
        "Split into %d training rows and %d test rows.", counts["train"], counts["test"]
    )
    return split_df


def examples(prices_df: DataFrame, series: Series = DAILY_SERIES_SPEC) -> DataFrame:
    """Build labelled rows from a price table and materialize them with a train/test split."""
    return store_split(build_labelled_rows(prices_df, series))


def get_training_rows(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("is_test"))


def with_prediction(df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the model's `prediction` column. Return an empty DataFrame if the model is None."""
    if model is None:
        return df.filter(F.lit(False)).withColumn(
            "prediction", F.lit(None).cast("double")
        )
    return model.transform(df)


@dataclass(frozen=True)
class Forecaster:
    """A fitted scaler and its models, keyed by name. With no training rows, the models are None and nothing is scored.

    `periods` holds the indicator periods used in training. Rows to be scored must use the same periods.
    """

    scaler: Scaler
    models: dict[str, PipelineModel | None]
    fit_seconds: dict[str, float]
    train_rows: int
    periods: Periods = Periods()

    @classmethod
    def train(
        cls,
        df: DataFrame,
        regressors: Regressors | None = None,
        periods: Periods = Periods(),
    ) -> "Forecaster":
        """Fit the scaler on the full output of `store_split`, then fit every regressor on the same training split."""
        observation = Observation()
        scaler = Scaler.fit(
            df.observe(observation, F.count_if(~F.col("is_test")).alias("train_rows"))
        )
        train_df = scaler.transform(get_training_rows(df))
        train_rows = observation.get["train_rows"]
        models, fit_seconds = {}, {}
        for name, regressor in (regressors or default_regressors()).items():
            start_time = time.perf_counter()
            models[name] = regressor.fit(train_df) if train_rows else None
            fit_seconds[name] = time.perf_counter() - start_time
        return cls(scaler, models, fit_seconds, train_rows, periods)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `<model>_pred` column per model without a shuffle. Input rows must have all features."""
        for name, model in self.models.items():
            scored_df = with_prediction(self.scaler.transform(df), model)
            df = scored_df.select(
                *df.columns, F.col("prediction").alias(prediction_column(name))
            )
        return df

    def compare(self, predictions_df: DataFrame) -> DataFrame:
        """Return one row of test metrics per model from `predict`'s output, with the naive no-change baseline's MAE."""
        scores = [
            F.struct(
                F.lit(name).alias("name"),
                F.lit(self.train_rows).cast("long").alias("train_rows"),
                F.count("*").alias("test_rows"),
                mae("close").alias("naive_mae"),
                *regression_scores(prediction_column(name), FIT_TOLERANCE),
                F.lit(seconds).alias("train_time"),
            )
            for name, seconds in self.fit_seconds.items()
        ]
        scores_df = (
            predictions_df.filter("is_test")
            .agg(F.array(*scores).alias("scores"))
            .select(F.inline("scores"))
        )
        return scores_df.filter(F.col("train_rows") > 0)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write `scaler`, one `model_<name>` per model and a `manifest`, overwriting existing ones.

        The manifest is overwritten first and marked complete last, so an interrupted save is never loaded as a mix of
        old and new artifacts.
        """
        manifest_path = join_path(model_dir, "manifest")
        records = [
            (name, seconds, self.train_rows, *self.periods)
            for name, seconds in self.fit_seconds.items()
        ]
        write_parquet(
            create_small_dataframe(spark, records, _MANIFEST_SCHEMA), manifest_path
        )
        self.scaler.save(spark, join_path(model_dir, "scaler"))
        for name, model in self.models.items():
            if model is not None:
                model.write().overwrite().save(_model_location(model_dir, name))
        mark_finished(spark, manifest_path)

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, only: Sequence[str] | None = None
    ) -> "Forecaster":
        """Load a forecaster written by `save`, optionally limited to the models named in `only`."""
        manifest_path = join_path(model_dir, "manifest")
        if read_completion_marker(spark, manifest_path) is None:
            raise FileNotFoundError(
                f"There are no completely saved models in {model_dir}."
            )
        entries = {
            row["name"]: row for row in spark.read.parquet(manifest_path).collect()
        }
        names = only or sorted(entries)
        _, _, train_rows, *periods = entries[names[0]]
        return cls(
            Scaler.load(spark, join_path(model_dir, "scaler")),
            {
                name: _load_model(model_dir, name) if train_rows else None
                for name in names
            },
            {name: entries[name]["fit_seconds"] for name in names},
            train_rows,
            Periods(*periods),
        )


def _model_location(model_dir: str, name: str) -> str:
    return join_path(model_dir, f"model_{slugify(name)}")


def _load_model(model_dir: str, name: str) -> PipelineModel:
    return with_batch_scoring(PipelineModel.load(_model_location(model_dir, name)))
