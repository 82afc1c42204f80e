"""Skew-aware window functions over series of any length.

`Window.partitionBy("name")` sends all rows of a ticker to one task, and a single ticker can be a third of the table.
`segment_series` splits such series into segments that are processed in parallel, and keeps results exact in two ways:

* Bounded frames (a moving average, `lag`, `lead`) read overlap rows replicated from adjacent segments.
* Unbounded preceding frames (a rank, a running maximum, the start of a run) are computed within each segment and
  merged with an aggregate of the preceding segments. Changes and runs are first reduced per segment and materialized,
  so their upstream windows are computed only once.

If there is no skew, the plan uses a plain window with no extra steps.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pricetide.operators.cuts import (
    IS_OVERLAP,
    IS_SEGMENTED,
    SEGMENT,
    WindowExtent,
    ascending_nulls_last,
    find_segment_boundaries,
)
from pricetide.operators.series import Series
from pricetide.operators.skew import repartition_by_size
from pricetide.sources.scratch import materialize

_IS_DUPLICATE = "_copy"
_SORT_KEY = "_place"

AggregateFn = Callable[[Column], Column]
MergeFn = Callable[[Column, Column], Column]
# Output column name -> (aggregate function, input). The function must also merge its partial results (min, max, sum).
Measures = Mapping[str, tuple[AggregateFn, Column]]


@dataclass(frozen=True)
class Segments:
    """Rows partitioned for window functions. Compute over `rows` with `window()`, then call `finish`."""

    rows: DataFrame
    series: Series
    is_cut: bool

    def window(self, *partition_cols: str) -> WindowSpec:
        """Return the ordered window over each segment, optionally partitioned further by `partition_cols`."""
        return Window.partitionBy(*self._segment_keys(), *partition_cols).orderBy(
            *ascending_nulls_last(self.series.order)
        )

    def so_far(self) -> WindowSpec:
        """Return the cumulative window from the start of the segment to the current row, including overlap rows."""
        return self.window().rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def finish(self, df: DataFrame) -> DataFrame:
        """Drop the overlap rows and helper columns."""
        return self._own(df).drop(SEGMENT, IS_SEGMENTED, IS_OVERLAP, _IS_DUPLICATE)

    def last_per_time(self, df: DataFrame) -> DataFrame:
        """Keep the last row per key and time. Requires a lookahead of one row of `df`."""
        time = F.col(self.series.time)
        is_last = ~F.lead(time).over(self.window()).eqNullSafe(time)
        return df.withColumn("_is_last", is_last).filter("_is_last").drop("_is_last")

    def with_position(self, df: DataFrame, output_col: str = "position") -> DataFrame:
        """Add a 1-based row number within each series, counting only the rows in `df`."""
        counted_df = self._with_earlier(df, output_col, F.lit(1), F.sum, _null_safe_add)
        return counted_df.withColumn(
            output_col, F.coalesce(F.col(output_col), F.lit(0)) + 1
        )

    def with_highest_before(
        self, df: DataFrame, output_col: str, value_col: str
    ) -> DataFrame:
        """Add the maximum of `value_col` over all preceding rows of the series."""
        return self._with_earlier(df, output_col, F.col(value_col), F.max, F.greatest)

    def changes(self, df: DataFrame, value_col: str) -> DataFrame:
        """Return rows where `value_col` (must be non-null) differs from the previous row in `df`, even across segments."""
        lagged_df = self._placed(df).withColumn(
            "_before", F.lag(value_col).over(self.window())
        )
        changes_df = lagged_df.filter(~F.col(value_col).eqNullSafe(F.col("_before")))
        if self.is_cut:
            # Each segment's first row counts as a change here, so its last change always holds its final value.
            changes_df = materialize(changes_df)
            changes_df = self._carry(
                changes_df,
                changes_df,
                "_before",
                F.max_by(value_col, _SORT_KEY),
                _last_non_null,
                F.coalesce,
            )
        return changes_df.filter(F.col(value_col) != F.col("_before")).drop(
            "_before", _SORT_KEY
        )

    def runs(
        self, df: DataFrame, state_col: str, start_col: str, measures: Measures
    ) -> DataFrame:
        """Aggregate each run of consecutive rows into its key, `state_col`, `start_col` and measures.

        `start_col` must identify the run on its first row and be null elsewhere. The result does not need `finish`.
        """
        filled_df = self._placed(df).withColumn(
            start_col, _last_non_null(F.col(start_col)).over(self.so_far())
        )
        partial_runs_df = filled_df.groupBy(
            *self._segment_keys(), state_col, start_col
        ).agg(
            F.max(_SORT_KEY).alias(_SORT_KEY),
            *(agg_fn(value).alias(name) for name, (agg_fn, value) in measures.items())
        )
        if not self.is_cut:
            return partial_runs_df.drop(_SORT_KEY)
        partial_runs_df = materialize(partial_runs_df)
        joined_df = self._carry(
            partial_runs_df,
            partial_runs_df,
            start_col,
            F.max_by(start_col, _SORT_KEY),
            _last_non_null,
            F.coalesce,
        )
        final_aggs = (
            agg_fn(F.col(name)).alias(name) for name, (agg_fn, _) in measures.items()
        )
        return joined_df.groupBy(self.series.key, state_col, start_col).agg(*final_aggs)

    def _segment_keys(self) -> list[str]:
        return (
            [self.series.key, SEGMENT, IS_SEGMENTED]
            if self.is_cut
            else [self.series.key]
        )

    def _own(self, df: DataFrame) -> DataFrame:
        return df.filter(~F.col(IS_OVERLAP)) if self.is_cut else df

    def _placed(self, df: DataFrame) -> DataFrame:
        return self._own(df).withColumn(_SORT_KEY, F.row_number().over(self.window()))

    def _with_earlier(
        self,
        df: DataFrame,
        output_col: str,
        value: Column,
        agg_fn: AggregateFn,
        merge_fn: MergeFn,
    ) -> DataFrame:
        """Aggregate `value` over the series' preceding rows. Segment summaries need a second scan of segmented series."""
        df = self._own(df)
        cumulative_df = df.withColumn(
            output_col, agg_fn(value).over(_preceding_window(self.window()))
        )
        return (
            self._carry(df, cumulative_df, output_col, agg_fn(value), agg_fn, merge_fn)
            if self.is_cut
            else cumulative_df
        )

    def _carry(
        self,
        source_df: DataFrame,
        target_df: DataFrame,
        output_col: str,
        summary: Column,
        agg_fn: AggregateFn,
        merge_fn: MergeFn,
    ) -> DataFrame:
        """Aggregate the `summary` of preceding segments in `source_df` and merge it into `output_col` of `target_df`."""
        key = self.series.key
        # One row per segment of a segmented series, so `target_partition_count` bounds the broadcast size.
        prefix_aggs_df = (
            source_df.filter(IS_SEGMENTED)
            .groupBy(key, SEGMENT)
            .agg(summary.alias("_summary"))
            .select(
                F.col(key).alias("_to_key"),
                F.col(SEGMENT).alias("_to_segment"),
                agg_fn(F.col("_summary"))
                .over(_preceding_window(Window.partitionBy(key).orderBy(SEGMENT)))
                .alias("_carried"),
            )
        )
        join_condition = F.col(key).eqNullSafe(F.col("_to_key")) & (
            F.col(SEGMENT) == F.col("_to_segment")
        )
        return (
            target_df.join(F.broadcast(prefix_aggs_df), join_condition, "left")
            .withColumn(output_col, merge_fn(F.col(output_col), F.col("_carried")))
            .drop(*prefix_aggs_df.columns)
        )


def _preceding_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


def segment_series(
    df: DataFrame,
    series: Series,
    before: int | WindowExtent = 0,
    after: int | WindowExtent = 0,
) -> Segments:
    """Partition `df` into balanced segments for windows that read `before` preceding and `after` following rows.

    Counts the rows per key unless `series` is already `measured`. If keys are skewed, runs a job to find the boundaries.
    """
    if series.one_row_per_day:
        return _deduplicate(Segments(df, series, is_cut=False))
    key_skew = series.measured(df).load
    if not key_skew.is_skewed:
        return _deduplicate(
            Segments(
                repartition_by_size(df, key_skew.total_rows, series.key),
                series,
                is_cut=False,
            )
        )

    extents = [
        extent if isinstance(extent, WindowExtent) else WindowExtent(extent)
        for extent in (before, after)
    ]
    boundaries = find_segment_boundaries(df, series, key_skew, *extents)
    if boundaries.has_pile and series.drop_copies:
        # Partial aggregation removes duplicates map-side, before the shuffle.
        df = df.distinct()
    elif boundaries.has_pile:
        # Tied rows are interchangeable, so any tiebreaker can split them as long as it is stable across evaluations.
        df = materialize(df.withColumn(_IS_DUPLICATE, F.monotonically_increasing_id()))
        series = replace(series, ties=(*series.ties, _IS_DUPLICATE))
        boundaries = find_segment_boundaries(df, series, key_skew, *extents)
    segmented_df = repartition_by_size(
        boundaries.assign(df), key_skew.total_rows, series.key, SEGMENT, IS_SEGMENTED
    )
    return _deduplicate(Segments(segmented_df, series, is_cut=True))


def _deduplicate(segments: Segments) -> Segments:
    """Drop duplicates if `drop_copies` is set. They are adjacent after sorting, so this reuses the window's shuffle."""
    if not segments.series.drop_copies:
        return segments
    window = segments.window()
    is_first = F.row_number().over(window) == F.rank().over(window)
    return replace(
        segments,
        rows=segments.rows.withColumn("_first", is_first)
        .filter("_first")
        .drop("_first"),
    )
