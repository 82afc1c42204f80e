"""Resumable four-stage pipeline from daily prices to the ticker report. Each stage persists its output for the next."""

import hashlib
import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.functions.holdout import is_test_row
from pricetide.functions.labels import prediction_column
from pricetide.functions.signals import Periods
from pricetide.ml.forecaster import Forecaster, Regressors, default_regressors
from pricetide.operators.indicators import enrich_with_target
from pricetide.operators.reports import kpis_by_ticker
from pricetide.schemas import TABLE_SCHEMAS
from pricetide.sources.files import join_path, read_completion_marker, mark_finished
from pricetide.sources.formats import files_fingerprint, read_parquet, write_parquet

log = logging.getLogger(__name__)

ENRICHED = "enriched.parquet"
MODELS = "models"
PREDICTIONS = "predictions.parquet"
REPORT = "report.parquet"


def _run_stage(
    spark: SparkSession, path: str, input_fingerprint: str, build: Callable[[str], None]
) -> str:
    """Run a stage unless it already completed with the same input. Return an id that is unique to each build.

    The build id is hashed into the next stage's completion marker, so a rebuild invalidates all downstream stages.
    """
    input_hash = hashlib.sha256(input_fingerprint.encode()).hexdigest()
    build_id = read_completion_marker(spark, path)
    if build_id and build_id.startswith(input_hash):
        log.info("Skipping %s, which is up to date.", path)
        return build_id
    build(path)
    build_id = f"{input_hash} {uuid.uuid4().hex}"
    mark_finished(spark, path, build_id)
    log.info("Finished %s.", path)
    return build_id


def prices_to_report(
    spark: SparkSession,
    source: str,
    output: str,
    regressors: Regressors | None = None,
    periods: Periods = Periods(),
) -> DataFrame:
    """Enrich, train, score and report, resuming from the first stage that is incomplete or whose input has changed.

    `source` is a Parquet table of daily prices with a `row_id`. Changing only a regressor's hyperparameters does not
    trigger a rebuild; use a separate output directory in that case.
    """
    regressors = regressors or default_regressors()

    def read_labelled() -> DataFrame:
        return spark.read.parquet(join_path(output, ENRICHED)).filter(
            F.col("target").isNotNull()
        )

    def enrich_prices(path: str) -> None:
        # Compute the label in the same shuffle as the indicators, so later stages don't reshuffle the rows.
        prices = read_parquet(spark, source, TABLE_SCHEMAS["daily_prices"])
        write_parquet(
            enrich_with_target(prices, periods=periods).withColumn(
                "is_test", is_test_row()
            ),
            path,
        )

    def train(path: str) -> None:
        Forecaster.train(read_labelled(), regressors, periods).save(spark, path)

    def score(path: str) -> None:
        scored = Forecaster.load(spark, join_path(output, MODELS)).predict(
            read_labelled()
        )
        pred_columns = map(prediction_column, regressors)
        write_parquet(
            scored.select(
                "row_id", "date", "name", "close", "target", *pred_columns, "is_test"
            ),
            path,
        )

    def write_report(path: str) -> None:
        write_parquet(
            kpis_by_ticker(
                spark.read.parquet(join_path(output, PREDICTIONS)), list(regressors)
            ),
            path,
        )

    build_id = _run_stage(
        spark,
        join_path(output, ENRICHED),
        f"{files_fingerprint(spark, source)} {periods}",
        enrich_prices,
    )
    build_id = _run_stage(
        spark, join_path(output, MODELS), " ".join([build_id, *regressors]), train
    )
    build_id = _run_stage(spark, join_path(output, PREDICTIONS), build_id, score)
    _run_stage(spark, join_path(output, REPORT), build_id, write_report)
    return spark.read.parquet(join_path(output, REPORT))
