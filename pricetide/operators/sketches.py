"""Approximate aggregations using mergeable sketches. Each task uses bounded memory, and only sketches are shuffled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions.numbers import finite_or_null
from pricetide.operators.reports import unpivot_predictions
from pricetide.operators.series import INTRADAY_SERIES_SPEC

# 2^14 registers give a standard error of 0.8% using at most 16 KB per day.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_ERROR_RANK_ACCURACY = 5_000
_PRICE_RANK_ACCURACY = 2_000
# The count error is less than 3.5 / 10,000 of the total row count.
_TRACKED_TICKERS = 10_000


def daily_ticker_sketches(bars: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of the tickers per `date`. Names are hashed because the sketch skips empty strings."""
    by_date = bars.filter(INTRADAY_SERIES_SPEC.contains()).groupBy(
        F.col("ts").cast("date").alias("date")
    )
    return by_date.agg(
        F.hll_sketch_agg(F.xxhash64("name"), _REGISTER_BITS).alias("sketch")
    )


def ticker_counts(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct ticker count for each date with a sketch, and for the seven calendar days ending on it."""
    exploded = sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
    is_same_day = F.col("age") == 0
    return (
        exploded.groupBy(F.date_add("date", "age").alias("date"))
        .agg(
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "day_tickers"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_tickers"),
        )
        .filter(F.col("day_tickers").isNotNull())
    )


def error_quantiles(
    predictions: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the absolute error, with one row per model, train/test split and `percent`."""
    abs_error = F.abs(F.col("target") - F.col("prediction"))
    quantiles = F.percentile_approx(
        abs_error,
        [percentile / 100 for percentile in percentiles],
        _ERROR_RANK_ACCURACY,
    )
    return (
        unpivot_predictions(predictions.filter(F.col("is_test").isNotNull()))
        .groupBy("model", "is_test")
        .agg(F.count("*").alias("row_count"), quantiles.alias("estimates"))
        .select("*", F.posexplode("estimates").alias("index", "abs_error"))
        .select(
            "model",
            "is_test",
            F.lit(list(percentiles))[F.col("index")].alias("percent"),
            "row_count",
            "abs_error",
        )
    )


def price_quantiles(bars: DataFrame) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles per ticker and `measure` (close or volume) over deduplicated bars."""
    measures = {
        "close": finite_or_null("close"),
        "volume": F.col("volume").cast("double"),
    }
    summaries = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count(value).alias("value_count"),
            F.percentile_approx(value, [0.01, 0.5, 0.99], _PRICE_RANK_ACCURACY).alias(
                "estimates"
            ),
        )
        for name, value in measures.items()
    ]
    quantile_columns = [
        F.col("estimates")[index].alias(name)
        for index, name in enumerate(("p01", "p50", "p99"))
    ]
    return (
        bars.filter(F.col("name").isNotNull())
        .select("bar_id", "name", *measures)
        .distinct()
        .groupBy("name")
        .agg(F.array(*summaries).alias("summaries"))
        .select("name", F.inline("summaries"))
        .filter(F.col("value_count") > 0)
        .select("name", "measure", "value_count", *quantile_columns)
    )


def busiest_tickers(bars: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find tickers with at least `min_share` of the rows with a non-null name, using a one-pass frequent-items sketch.

    The threshold is lowered by the sketch's error bound, so there are no false negatives, but a ticker just below
    `min_share` may be included.
    """
    threshold = min_share - 3.5 / _TRACKED_TICKERS
    if threshold < 2 / _TRACKED_TICKERS:
        raise ValueError(
            f"A share of {min_share} is within the sketch's error; count exactly instead."
        )
    top_k = F.call_function(
        "approx_top_k",
        F.col("name"),
        F.lit(int(2 / threshold)),
        F.lit(_TRACKED_TICKERS),
    )
    return (
        bars.filter(F.col("name").isNotNull())
        .agg(top_k.alias("frequent"), F.count("*").alias("total_rows"))
        .select(F.inline("frequent").alias("name", "estimated_rows"), "total_rows")
        .filter(F.col("estimated_rows") >= threshold * F.col("total_rows"))
    )
