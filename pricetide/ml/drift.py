"""Measure feature drift between a model's training data and new data."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.schemas import FEATURES
from pricetide.sources.scratch import materialize
from pricetide.sources.tables import create_small_dataframe

# Round derived features to this many decimals so floating-point noise doesn't make equal values differ.
_DECIMALS = {"sma": 6, "rsi": 6}
_RESULT_SCHEMA = (
    "feature string, train_rows long, new_rows long, train_min double, train_max double, "
    "rows_below long, rows_above long, distance double"
)


def _select_rounded_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    rounded_cols = {
        name: F.round(name, _DECIMALS[name]) for name in features if name in _DECIMALS
    }
    return df.select(*features).withColumns(rounded_cols)


def _compute_ks_distances(
    train_df: DataFrame, new_df: DataFrame, tolerance: float
) -> list[float]:
    """Approximate each column's Kolmogorov-Smirnov distance, underestimating it by at most `tolerance`.

    Both empirical CDFs are evaluated exactly just below and just above a fixed number of training quantiles. The
    training CDF changes very little between adjacent quantiles, which bounds the error.
    """
    feature_cols = train_df.columns
    bin_cols = [f"{name}_bin" for name in train_df.columns]
    combined_df = train_df.withColumn("is_new", F.lit(0)).union(
        new_df.withColumn("is_new", F.lit(1))
    )
    # Adding 0.0 casts to double and normalizes -0.0 to 0.0.
    combined_df = combined_df.withColumns(
        {name: F.col(name) + 0.0 for name in feature_cols}
    )
    probabilities = np.linspace(0, 1, round(2 / tolerance) + 1).tolist()
    quantiles = (
        np.array(train_df.approxQuantile(feature_cols, probabilities, tolerance / 5))
        + 0.0
    )
    splits = [
        np.unique([-np.inf, *edges, *np.nextafter(edges, np.inf), np.inf]).tolist()
        for edges in quantiles
    ]
    binned_df = Bucketizer(
        inputCols=feature_cols, outputCols=bin_cols, splitsArray=splits
    ).transform(combined_df)
    exploded_df = binned_df.select(
        "is_new", F.posexplode(F.array(*bin_cols).cast("array<int>"))
    )
    *indices, counts = (
        column.to_numpy()
        for column in exploded_df.groupBy(*exploded_df.columns)
        .count()
        .toArrow()
        .columns
    )
    histograms = np.zeros((2, len(feature_cols), max(map(len, splits))))
    histograms[tuple(indices)] = counts
    cdfs = histograms.cumsum(axis=2) / histograms.sum(axis=2, keepdims=True)
    return np.abs(cdfs[0] - cdfs[1]).max(axis=1).tolist()


def measure_drift(
    train_df: DataFrame,
    new_df: DataFrame,
    features: Sequence[str] = FEATURES,
    tolerance: float = 0.001,
) -> DataFrame:
    """Return one row per `feature` with its training range, counts of new rows outside it, and the KS `distance`.

    Features must not be null. The result is empty if either input is empty.
    """
    spark = train_df.sparkSession
    train_df, new_df = (
        materialize(_select_rounded_features(df, features)) for df in (train_df, new_df)
    )
    range_exprs = (F.array(F.min(name), F.max(name)) for name in features)
    train_rows, *ranges = train_df.agg(F.count("*"), *range_exprs).collect()[0]
    out_of_range_exprs = (
        F.array(
            F.count_if(F.col(name) < F.lit(low)), F.count_if(F.col(name) > F.lit(high))
        )
        for name, (low, high) in zip(features, ranges, strict=True)
    )
    new_rows, *out_of_range_counts = new_df.agg(
        F.count("*"), *out_of_range_exprs
    ).collect()[0]
    if not (train_rows and new_rows):
        return create_small_dataframe(spark, [], _RESULT_SCHEMA)
    stats = zip(
        features,
        ranges,
        out_of_range_counts,
        _compute_ks_distances(train_df, new_df, tolerance),
        strict=True,
    )
    records = [
        (name, train_rows, new_rows, *map(float, bounds), *counts, distance)
        for name, bounds, counts, distance in stats
    ]
    return create_small_dataframe(spark, records, _RESULT_SCHEMA)
