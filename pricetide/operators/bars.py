"""Aggregation of intraday bars into longer periods."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.functions.numbers import exact_sum
from pricetide.operators.series import INTRADAY_SERIES_SPEC
from pricetide.schemas import BAR_COLUMNS

BAR_MEASURES = (*BAR_COLUMNS, "bar_count")


def as_partial_bars(bars_df: DataFrame, period_name: str, period: Column) -> DataFrame:
    """Convert each intraday bar to a partial aggregate, with the sort keys of its open and close for `merge_bars`."""
    order_key = F.struct(*INTRADAY_SERIES_SPEC.order)
    return INTRADAY_SERIES_SPEC.rows_of(bars_df).select(
        "name",
        period.alias(period_name),
        *BAR_COLUMNS,
        F.lit(1).cast("long").alias("bar_count"),
        F.when(F.col("open").isNotNull(), order_key).alias("opened"),
        F.when(F.col("close").isNotNull(), order_key).alias("closed"),
    )


def merge_bars(partial_bars_df: DataFrame, period_name: str) -> DataFrame:
    """Merge partial bars into one per ticker and period. Late-arriving bars can be merged into the result in any order.

    The volume is summed exactly, without overflow; `finalize_bars` casts it to a long.
    """
    return partial_bars_df.groupBy("name", period_name).agg(
        F.min_by("open", "opened").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "closed").alias("close"),
        exact_sum("volume").alias("volume"),
        F.sum("bar_count").alias("bar_count"),
        F.min("opened").alias("opened"),
        F.max("closed").alias("closed"),
    )


def finalize_bars(merged_df: DataFrame, period_name: str) -> DataFrame:
    """Project merged bars to the output schema. A volume that overflows 64 bits becomes null."""
    return merged_df.select("name", period_name, *BAR_MEASURES).withColumn(
        "volume", F.col("volume").try_cast("long")
    )


def aggregate_daily_bars(bars_df: DataFrame) -> DataFrame:
    """Deduplicate bars and aggregate them by ticker and calendar day, in the daily price schema plus `bar_count`."""
    deduplicated_df = bars_df.select("bar_id", "name", "ts", *BAR_COLUMNS).distinct()
    return finalize_bars(
        merge_bars(
            as_partial_bars(deduplicated_df, "date", F.col("ts").cast("date")), "date"
        ),
        "date",
    )
