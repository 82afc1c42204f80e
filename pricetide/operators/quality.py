"""Price table profiling and data quality checks for the indicators' implicit assumptions."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.numbers import nullify_non_finite, sum_or_zero
from pricetide.functions.signals import is_complete
from pricetide.functions.totals import price_aggregates, time_range
from pricetide.operators.segments import segment_series
from pricetide.operators.series import DAILY_SERIES_SPEC, Series
from pricetide.operators.skew import repartition_by_size
from pricetide.schemas import BAR_COLUMNS, PRICE_COLUMNS

_DELIVERY_ORDER_SERIES = Series(time="row_id")


def summarize_tickers(prices: DataFrame) -> DataFrame:
    """Compute `row_count`, `mean_close`, `total_volume`, `date_min` and `date_max` over all rows of each ticker."""
    valid_df = prices.filter(F.col("name").isNotNull())
    return valid_df.groupBy("name").agg(
        F.count("*").alias("row_count"), *price_aggregates(), *time_range()
    )


def get_ticker_history(
    prices: DataFrame, ticker: str, series: Series = DAILY_SERIES_SPEC
) -> DataFrame:
    """Return a ticker's rows with their `position` in time order, nulls last. The filter is pushed down to the scan."""
    segments = segment_series(
        nullify_non_finite(prices.filter(F.col(series.key) == ticker)), series
    )
    return segments.finish(segments.with_position(segments.rows))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per input column with its position, data type and exact missing and distinct counts."""

    def profile_column(position: int, col_name: str, data_type: str) -> Column:
        return F.struct(
            F.lit(col_name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(col_name)).alias("missing_count"),
            F.count_distinct(col_name).alias("distinct_count"),
        )

    profiles = [
        profile_column(position, *column)
        for position, column in enumerate(df.dtypes, start=1)
    ]
    return (
        nullify_non_finite(df)
        .agg(F.array(*profiles).alias("_profiles"))
        .select(F.inline("_profiles"))
    )


def is_implausible() -> Column:
    """Check whether a bar has a non-positive price, a negative volume or a price outside its low-high range."""
    return (
        (F.least(*PRICE_COLUMNS) <= 0)
        | (F.col("volume") < 0)
        | (F.greatest(*PRICE_COLUMNS) > F.col("high"))
        | (F.least(*PRICE_COLUMNS) < F.col("low"))
    )


def quality_by_ticker(prices: DataFrame) -> DataFrame:
    """Count undated, duplicate, out-of-order, incomplete and implausible rows and conflicting dates per ticker."""
    valid_df = _DELIVERY_ORDER_SERIES.rows_of(prices)
    series = _DELIVERY_ORDER_SERIES.measured(valid_df)
    segments = segment_series(valid_df, series)
    df = segments.finish(
        segments.with_highest_before(segments.rows, "_latest_date", "date")
    )
    if segments.is_cut:
        # Rows for one date may span several segments, and there are roughly as many groups as rows.
        df = repartition_by_size(df, series.load.total_rows, "name", "date")
    conflict_checks = [
        (F.min(col_name) < F.max(col_name))
        | F.count(col_name).between(1, F.count("*") - 1)
        for col_name in BAR_COLUMNS
    ]
    daily_stats_df = df.groupBy("name", "date").agg(
        F.count("*").alias("rows"),
        reduce(operator.or_, conflict_checks).alias("conflicts"),
        F.count_if(F.col("date") < F.col("_latest_date")).alias("out_of_order"),
        F.count_if(~is_complete()).alias("incomplete"),
        F.count_if(is_implausible()).alias("implausible"),
    )
    has_date = F.col("date").isNotNull()
    return daily_stats_df.groupBy("name").agg(
        F.sum("rows").alias("row_count"),
        sum_or_zero(F.when(~has_date, F.col("rows"))).alias("undated_rows"),
        sum_or_zero(F.when(has_date, F.col("rows") - 1)).alias("repeated_rows"),
        F.count_if(has_date & F.col("conflicts")).alias("conflicting_dates"),
        F.sum("out_of_order").alias("out_of_order_rows"),
        F.sum("incomplete").alias("incomplete_rows"),
        F.sum("implausible").alias("implausible_rows"),
    )


def find_history_gaps(prices: DataFrame, max_gap_days: int = 5) -> DataFrame:
    """Return `date`, `next_date` and `gap_days` for gaps over `max_gap_days` between a ticker's complete bars."""
    # Buckets are too short to contain a reportable gap, so only their min and max dates matter. With one row per
    # bucket, the date range bounds the size of each ticker's window partition.
    date_bucket = F.floor(F.unix_date("date") / (max_gap_days + 1))
    buckets_df = (
        DAILY_SERIES_SPEC.rows_of(prices)
        .filter(is_complete())
        .groupBy("name", date_bucket)
        .agg(*time_range())
    )
    next_date = F.lead("date_min").over(Window.partitionBy("name").orderBy("date_min"))
    return (
        buckets_df.select(
            "name", F.col("date_max").alias("date"), next_date.alias("next_date")
        )
        .withColumn("gap_days", F.datediff("next_date", "date"))
        .filter(F.col("gap_days") > max_gap_days)
    )
