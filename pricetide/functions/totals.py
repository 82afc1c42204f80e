"""Aggregate expressions over price rows, used for summaries and control totals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricetide.functions.numbers import finite_or_null, sum_or_zero


def price_aggregates() -> list[Column]:
    """Return the `mean_close` (finite closes only) and `total_volume` aggregates."""
    return [
        F.avg(finite_or_null("close")).alias("mean_close"),
        sum_or_zero("volume").alias("total_volume"),
    ]


def time_range(time_column: str = "date") -> list[Column]:
    """Return the `<time_column>_min` and `<time_column>_max` aggregates."""
    return [
        F.min(time_column).alias(f"{time_column}_min"),
        F.max(time_column).alias(f"{time_column}_max"),
    ]
