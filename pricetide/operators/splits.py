"""Reconcile reported stock splits with price jumps, and compute split-adjusted price history.

The notices also include splits that the prices are already adjusted for. A split therefore counts as a *break* (a price
discontinuity) only if that day's return is an outlier and reversing the split explains most of the return.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.functions.numbers import finite_or_null, nullify_non_finite
from pricetide.functions.signals import simple_return
from pricetide.operators.ordering import last_per_group
from pricetide.operators.outliers import flag_outlier_returns
from pricetide.operators.segments import segment_series
from pricetide.operators.series import DAILY_SERIES_SPEC, Series
from pricetide.operators.skew import skew_aware_join
from pricetide.schemas import PRICE_COLUMNS
from pricetide.sources.scratch import materialize

_NOTICE_SERIES = Series(ties=("split_id",))


def get_valid_splits(notices: DataFrame) -> DataFrame:
    """Return the latest notice per ticker and day, unless it withdraws the split or has an invalid ratio."""
    return last_per_group(
        _NOTICE_SERIES.rows_of(notices),
        ["name", "date"],
        ["split_id", "ratio"],
        _NOTICE_SERIES,
    ).filter("ratio > 0")


def _product(ratios: Column) -> Column:
    return F.aggregate(ratios, F.lit(1.0), lambda acc, ratio: acc * ratio)


def _nest_by_ticker(df: DataFrame, output_column: str, *columns: str) -> DataFrame:
    """Collect each ticker's rows into a date-sorted array. Its size is bounded, as there is at most one row per day."""
    return df.groupBy("name").agg(
        F.sort_array(F.collect_list(F.struct("date", *columns))).alias(output_column)
    )


def _find_split_events(prices: DataFrame, splits: DataFrame) -> DataFrame:
    """Return outlier rows and the first row on or after each split, with `split_ids`, `ratio` and `status`."""
    series = DAILY_SERIES_SPEC.measured(prices.filter(DAILY_SERIES_SPEC.contains()))
    segments = segment_series(series.rows_of(prices), series, before=1)
    window = segments.window()
    daily_return = simple_return(F.col("close"), F.lag("close").over(window))
    returns = segments.finish(
        segments.rows.withColumns(
            {"daily_return": daily_return, "since": F.lag("date").over(window)}
        )
    )
    returns = materialize(
        returns.select("row_id", "name", "date", "since", "daily_return")
    )

    def applies_to_row(split: Column) -> Column:
        return (split["date"] <= F.col("date")) & (
            F.col("since").isNull() | (split["date"] > F.col("since"))
        )

    returns_with_splits = skew_aware_join(
        returns, _nest_by_ticker(splits, "splits", "split_id", "ratio"), "name"
    )
    outliers = flag_outlier_returns(returns.drop("since").dropna(), series)
    events = (
        returns_with_splits.withColumn("splits", F.filter("splits", applies_to_row))
        .filter(F.size("splits") > 0)
        .unionByName(outliers, allowMissingColumns=True)
        .groupBy("row_id", "name", "date")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("daily_return", "splits", "found_in_round")
            )
        )
        .withColumns(
            {
                "split_ids": F.col("splits.split_id"),
                "ratio": _product(F.col("splits.ratio")),
            }
        )
    )
    gross_return = 1 + F.col("daily_return")
    is_outlier = F.col("found_in_round").isNotNull()
    matches_ratio = (
        F.abs(F.ln(gross_return * F.col("ratio"))) < F.abs(F.ln(gross_return)) / 2
    )
    status = (
        F.when(F.col("splits").isNull(), "unexplained")
        .when(gross_return.isNull(), "uncovered")
        .when(matches_ratio, F.when(is_outlier, "found").otherwise("missed"))
        .otherwise(F.when(is_outlier, "conflict").otherwise("adjusted"))
    )
    return events.withColumn("status", status)


def reconcile_splits(prices: DataFrame, notices: DataFrame) -> DataFrame:
    """Return every split matched to its price row, plus unmatched outliers, each with a `status`.

    A split is 'found' if the return matches its ratio and is an outlier, 'missed' if the return only matches,
    'conflict' if it is only an outlier, and otherwise already 'adjusted'. A split with no return is 'uncovered'.
    An outlier with no split is 'unexplained'.
    """
    splits = get_valid_splits(notices)
    events = materialize(_find_split_events(prices, splits))
    split_matches = events.select(
        F.explode("split_ids").alias("split_id"), "row_id", "daily_return", "status"
    )
    reconciled = splits.join(split_matches, "split_id", "left").fillna(
        "uncovered", "status"
    )
    combined = reconciled.unionByName(
        events.filter(F.col("split_ids").isNull()), allowMissingColumns=True
    )
    return combined.select(
        "split_id", "row_id", "name", "date", "ratio", "daily_return", "status"
    )


def adjust_for_splits(prices: DataFrame, notices: DataFrame) -> DataFrame:
    """Back-adjust prices and volume for splits. `factor` is the product of the ratios of all later breaks."""
    breaks = _find_split_events(prices, get_valid_splits(notices)).filter(
        F.col("status") == "found"
    )
    later_breaks = F.filter("breaks", lambda split: split["date"] > F.col("date"))
    joined = skew_aware_join(
        nullify_non_finite(prices),
        _nest_by_ticker(breaks, "breaks", "ratio"),
        "name",
        "left",
    )
    adjusted = {
        name: finite_or_null(F.try_divide(name, "factor")) for name in PRICE_COLUMNS
    }
    return (
        joined.withColumn(
            "factor", F.coalesce(_product(later_breaks["ratio"]), F.lit(1.0))
        )
        .withColumns(
            {
                **adjusted,
                "volume": finite_or_null(F.col("volume") * F.col("factor")),
                "factor": finite_or_null("factor"),
            }
        )
        .select(*prices.columns, "factor")
    )
