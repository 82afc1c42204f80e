"""Global row numbering and selection of the first or last rows per group."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.operators.cuts import ascending_nulls_last, sort_key
from pricetide.operators.segments import segment_series
from pricetide.operators.series import Series
from pricetide.operators.skew import target_partition_count
from pricetide.sources.scratch import materialize_in_order

# `monotonically_increasing_id` stores the row offset in this many low bits and the partition ID in the upper bits.
_ROW_OFFSET_BITS = 33


def sort_with_position(
    df: DataFrame, order_cols: Sequence[str], output_col: str = "position"
) -> DataFrame:
    """Sort globally, ascending with nulls last, and assign consecutive row numbers starting at 1.

    Rows are range-partitioned, sorted and materialized once with their offsets within each partition. A row's
    position is its offset plus the row count of all preceding partitions. End `order_cols` with a unique column,
    since tied rows go to the same partition.
    """
    partitioned_df = df.repartitionByRange(
        target_partition_count(df.sparkSession), *ascending_nulls_last(order_cols)
    )
    numbered_df = partitioned_df.sortWithinPartitions(
        *ascending_nulls_last(order_cols)
    ).withColumn("_row", F.monotonically_increasing_id())
    materialized_df = materialize_in_order(numbered_df)
    partition_id = F.shiftright("_row", _ROW_OFFSET_BITS)
    partition_sizes = dict(materialized_df.groupBy(partition_id).count().collect())
    start_positions = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    partition_start = F.expr(
        f"array({', '.join(f'{start}L' for start in start_positions)})"
    )[partition_id]
    return materialized_df.withColumn(
        output_col, partition_start + F.col("_row") % 2**_ROW_OFFSET_BITS
    ).drop("_row")


def last_per_group(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str], series: Series
) -> DataFrame:
    """Return `columns` from each group's last row in series order. Partial aggregation allows groups of any size."""
    last_row = F.max_by(F.struct(*columns), sort_key(series.order))
    return (
        df.groupBy(*group_cols)
        .agg(last_row.alias("_last"))
        .select(*group_cols, "_last.*")
    )


def last_per_day(df: DataFrame, series: Series) -> DataFrame:
    """Return the last row per key and day. A later window by key reuses the shuffle unless a series was segmented."""
    segments = segment_series(df, series, after=1)
    return segments.finish(segments.last_per_time(segments.rows))


def desc_rounded(measure: Column) -> Column:
    """Order by `measure` descending, rounded to 9 decimals so floating-point noise does not break ties."""
    return F.round(measure, 9).desc()


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first `limit` rows per group with their 1-based `position`.

    Spark applies the group limit within each task before the shuffle, so a large group does not overload one task.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("position", position).filter(F.col("position") <= limit)
