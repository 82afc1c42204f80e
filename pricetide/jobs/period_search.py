"""Grid-search the indicator periods, and write the enriched rows and the linear model for the best pair.

Regardless of the number of candidates, the indicators need one shuffle, fitting one pass and evaluation another.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.functions.holdout import is_test_row, is_validation_row
from pricetide.functions.metrics import mae
from pricetide.functions.signals import Periods
from pricetide.jobs.end_to_end import ENRICHED, MODELS
from pricetide.ml.forecaster import Forecaster
from pricetide.ml.linear import LeastSquaresEstimator, LinearFit
from pricetide.ml.moments import compute_moments
from pricetide.operators.indicators import enrich_with_candidates
from pricetide.schemas import BAR_COLUMNS, LINEAR_REGRESSION, TABLE_SCHEMAS
from pricetide.sources.files import join_path
from pricetide.sources.formats import publish, read_stored
from pricetide.sources.scratch import materialize
from pricetide.sources.tables import create_small_dataframe

SMA_CANDIDATES = (10, 20, 50)
RSI_CANDIDATES = (7, 14, 28)
SEARCH = "search.parquet"

# Errors within this tolerance count as a tie, which is broken in favour of the shorter periods.
_TIE_TOLERANCE = 1e-6
_RESULT_SCHEMA = (
    "sma_period int, rsi_period int, train_rows long, validation_rows long, test_rows long, "
    "validation_mae double, test_mae double, is_chosen boolean"
)


def _indicator_column_mapping(periods: Periods) -> dict[str, str]:
    return {f"sma_{periods.sma}": "sma", f"rsi_{periods.rsi}": "rsi"}


def _evaluate_candidates(
    labelled: DataFrame, candidates: Sequence[Periods]
) -> dict[Periods, tuple]:
    """Return each candidate's training, validation and test row counts, and its validation and test MAE."""
    indicators = sorted(
        {name for periods in candidates for name in _indicator_column_mapping(periods)}
    )
    split_flags = (F.col("is_validation"), F.col("is_test"))
    moments = compute_moments(
        labelled.filter(~split_flags[0] & ~split_flags[1]),
        [*BAR_COLUMNS, *indicators, "target"],
    )
    fits = (
        LinearFit.from_moments(
            moments, [*BAR_COLUMNS, *_indicator_column_mapping(periods)]
        )
        for periods in candidates
    )
    mae_exprs = (
        F.array(*(mae(F.when(flag, fit.prediction())) for flag in split_flags))
        for fit in fits
    )
    validation_rows, test_rows, *errors = labelled.agg(
        *map(F.count_if, split_flags), *mae_exprs
    ).collect()[0]
    if not (moments.rows and validation_rows):
        return {}
    row_counts = (moments.rows, validation_rows, test_rows)
    return {
        periods: (*row_counts, *maes)
        for periods, maes in zip(candidates, errors, strict=True)
    }


def search_periods(
    spark: SparkSession,
    source: str,
    output: str,
    sma_periods: Sequence[int] = SMA_CANDIDATES,
    rsi_periods: Sequence[int] = RSI_CANDIDATES,
) -> DataFrame:
    """Write and return the errors of all pairs of periods, and write `enriched.parquet` and `models` for the best.

    The choice is made on validation rows alone. Without those, or without training rows, there is none.
    """
    prices = read_stored(spark, source, TABLE_SCHEMAS["daily_prices"])
    period_grid = sorted(set(sma_periods)), sorted(set(rsi_periods))
    split_flags = {"is_test": is_test_row(), "is_validation": is_validation_row()}
    features = materialize(
        enrich_with_candidates(prices, *period_grid).withColumns(split_flags)
    )
    labelled = features.filter(F.col("target").isNotNull())
    scores = _evaluate_candidates(
        labelled, [Periods(*pair) for pair in product(*period_grid)]
    )

    errors = {
        periods: validation_mae for periods, (*_, validation_mae, _) in scores.items()
    }
    best = min(
        (
            pair
            for pair, error in errors.items()
            if error <= min(errors.values()) + _TIE_TOLERANCE
        ),
        default=None,
    )
    if best:
        enriched = features.withColumnsRenamed(_indicator_column_mapping(best)).select(
            *prices.columns, "sma", "rsi"
        )
        publish(enriched, join_path(output, ENRICHED), "enriched rows")
        is_held_out = F.col("is_test") | F.col("is_validation")
        examples = labelled.withColumnsRenamed(
            _indicator_column_mapping(best)
        ).withColumn("is_test", is_held_out)
        Forecaster.train(
            examples, {LINEAR_REGRESSION: LeastSquaresEstimator()}, best
        ).save(spark, join_path(output, MODELS))
    records = [
        (*periods, *metrics, periods == best) for periods, metrics in scores.items()
    ]
    return publish(
        create_small_dataframe(spark, records, _RESULT_SCHEMA),
        join_path(output, SEARCH),
        "candidates",
    )
