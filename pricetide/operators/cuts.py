"""Range partitioning of ordered rows into overlapping segments of roughly equal size.

Segment boundaries come from a sample, as in a distributed sort. They only determine which tasks receive a row: every
row is still processed, and results do not depend on the sample. A segment that needs n rows past a boundary extends
to the n-th *sampled* row past it. Sampled rows are a subset of the data, so the overlap is always large enough.

Boundaries are collected to the driver once, so all downstream stages and task retries use the same ones.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pricetide.operators.series import Series
from pricetide.operators.skew import KeySkew

SEGMENT = "_segment"
IS_SEGMENTED = "_is_cut"
IS_OVERLAP = "_borrowed"

_MIN_SAMPLES_PER_SEGMENT = 64
# Sample this many rows per segment for each overlap row it needs, so overlaps add about 6% to a long series.
_SAMPLES_PER_OVERLAP_ROW = 16
# Capped because a single task computes each key's boundaries from its sample.
_MAX_SAMPLES_PER_KEY = 500_000


def ascending_nulls_last(order_cols: Sequence[str]) -> list[Column]:
    """Return the sort expressions for a series: ascending with nulls last."""
    return [F.asc_nulls_last(name) for name in order_cols]


def sort_key(order_cols: Sequence[str]) -> Column:
    """Build a struct sort key with the same ordering as `ascending_nulls_last`."""
    fields = (
        f"`{name}` IS NULL AS missing_{idx}, `{name}` AS value_{idx}"
        for idx, name in enumerate(order_cols)
    )
    return F.expr(f"struct({', '.join(fields)})")


def _with_range_index(
    df: DataFrame, order_cols: Sequence[str], max_ranges: int
) -> DataFrame:
    """Add `_at`, the index of the last range in the sorted `_zones` that starts at or before the row, or 0 if none.

    The binary search is unrolled into one projection per step so that it stays in generated code.
    """
    df = df.withColumns(
        {
            "_place": F.when(F.col("_zones").isNotNull(), sort_key(order_cols)),
            "_at": F.lit(0),
        }
    )
    for bit in reversed(range((max_ranges - 1).bit_length())):
        df = df.withColumn(
            "_at",
            F.expr(
                f"_at + if(get(_zones, _at + {2**bit}).start <= _place, {2**bit}, 0)"
            ),
        )
    return df


class WindowExtent(NamedTuple):
    """The number of rows a window needs on one side. With `where`, only matching rows are counted and replicated."""

    rows: int
    where: Column | None = None

    def counts(self) -> Column:
        return F.lit(True) if self.where is None else self.where


@dataclass(frozen=True)
class SegmentBoundaries:
    """The segment boundaries of every long series.

    Attributes:
        table: the sorted ranges (`_zones`) per key. All rows from one range's `start` to the next have the same
            primary segment (`own`) and are needed by the same segments, `first` through `last`.
        most_zones: the maximum number of ranges in any series.
        has_pile: whether any sort key value has more rows than a segment should hold. Tied rows cannot be split.
    """

    series: Series
    before: WindowExtent
    after: WindowExtent
    table: DataFrame
    most_zones: int
    has_pile: bool

    def assign(self, df: DataFrame) -> DataFrame:
        """Assign each row a `SEGMENT` and replicate it, flagged `IS_OVERLAP`, to the other segments that need it.

        When `IS_SEGMENTED` is false, the whole series is in segment 0.
        """
        key = F.col(self.series.key)
        ranges_df = F.broadcast(self.table.select(key.alias("_cut_key"), "_zones"))
        joined_df = df.join(ranges_df, key.eqNullSafe(F.col("_cut_key")), "left")
        joined_df = _with_range_index(joined_df, self.series.order, self.most_zones)

        output_cols = [*df.columns, F.col("_zones").isNotNull().alias(IS_SEGMENTED)]
        primary, first, last = (
            F.expr(f"coalesce(get(_zones, _at).{name}, 0)")
            for name in ("own", "first", "last")
        )
        if not (self.before.rows or self.after.rows):
            return joined_df.select(
                *output_cols, primary.alias(SEGMENT), F.lit(False).alias(IS_OVERLAP)
            )
        target_segments = F.sequence(
            F.when(self.after.counts(), first).otherwise(primary),
            F.when(self.before.counts(), last).otherwise(primary),
        )
        return (
            joined_df.select(
                *output_cols, primary.alias("_own"), target_segments.alias("_needed_by")
            )
            .withColumn(SEGMENT, F.explode_outer("_needed_by"))
            .withColumn(IS_OVERLAP, F.col(SEGMENT) != F.col("_own"))
            .drop("_own", "_needed_by")
        )


def plan_sampling(skew: KeySkew, overlap_rows: int) -> tuple[int, float]:
    """Return the number of sampled rows per segment and the sampling fraction.

    If the longest series' sample would be too large, segments first grow to half of an evenly balanced task's rows,
    then overlaps grow to half a segment. Only after that do segments grow further.
    """
    samples_per_segment = min(
        skew.segment_rows,
        max(_MIN_SAMPLES_PER_SEGMENT, _SAMPLES_PER_OVERLAP_ROW * overlap_rows),
    )
    fraction = min(
        samples_per_segment / skew.segment_rows,
        _MAX_SAMPLES_PER_KEY / skew.largest_key_rows,
    )
    return (
        min(
            samples_per_segment,
            max(
                _MIN_SAMPLES_PER_SEGMENT,
                2 * overlap_rows,
                int(fraction * skew.hot_above),
            ),
        ),
        fraction,
    )


def find_segment_boundaries(
    df: DataFrame,
    series: Series,
    skew: KeySkew,
    before: WindowExtent,
    after: WindowExtent,
) -> SegmentBoundaries:
    """Find boundaries that split each series into segments of about `skew.segment_rows` rows.

    Segment size grows with the table (see `target_partition_count`), so both the sample size and the number of ranges
    (three per segment) are bounded.
    """
    samples_per_segment, fraction = plan_sampling(skew, before.rows + after.rows)
    sample_df = df.select(
        series.key,
        sort_key(series.order).alias("start"),
        before.counts().alias("_before"),
        after.counts().alias("_after"),
    ).sample(fraction, seed=0)
    ranges_df = _build_ranges(sample_df, series.key, samples_per_segment, before, after)
    arrow_table = ranges_df.toArrow()
    return SegmentBoundaries(
        series,
        before,
        after,
        table=df.sparkSession.createDataFrame(arrow_table, ranges_df.schema),
        most_zones=pc.max(pc.list_value_length(arrow_table["_zones"])).as_py() or 1,
        has_pile=bool(pc.any(arrow_table["_pile"]).as_py()),
    )


def _build_ranges(
    sample_df: DataFrame,
    key: str,
    samples_per_segment: int,
    before: WindowExtent,
    after: WindowExtent,
) -> DataFrame:
    """Start a segment every `samples_per_segment` sampled rows, and a range wherever a row's target segments change."""

    def build_window(*partition_cols: str) -> WindowSpec:
        return Window.partitionBy(key, *partition_cols).orderBy("start")

    sort_keys_df = sample_df.groupBy(key, "start").agg(
        F.count("*").alias("_weight"),
        F.max("_before").alias("_before"),
        F.max("_after").alias("_after"),
    )
    sort_keys_df = sort_keys_df.withColumn(
        "own",
        (
            (F.sum("_weight").over(build_window()) - F.col("_weight"))
            / samples_per_segment
        ).cast("int"),
    )

    # A row is needed as far as the segment of the n-th matching sort key past it, or to the end if there is none.
    # A sort key that doesn't match the extent's filter takes this bound from its matching neighbour.
    first = last = F.col("own")
    if after.rows:
        sort_keys_df = sort_keys_df.withColumn(
            "_back",
            F.when(
                F.col("_after"), F.lag("own", after.rows).over(build_window("_after"))
            ),
        )
        first = F.coalesce(F.max("_back").over(build_window()), F.lit(0))
    if before.rows:
        sort_keys_df = sort_keys_df.withColumn(
            "_on",
            F.when(
                F.col("_before"),
                F.lead("own", before.rows).over(build_window("_before")),
            ),
        )
        descending_window = Window.partitionBy(key).orderBy(F.desc("start"))
        last = F.coalesce(
            F.min("_on").over(descending_window), F.max("own").over(descending_window)
        )

    segments = F.struct("first", "own", "last")
    range_struct = F.when(
        F.col("_opens_zone"), F.struct("start", "first", "own", "last")
    )
    return (
        sort_keys_df.withColumns({"first": first, "last": last})
        .withColumn(
            "_opens_zone", ~segments.eqNullSafe(F.lag(segments).over(build_window()))
        )
        .groupBy(key)
        .agg(
            F.sort_array(F.collect_list(range_struct)).alias("_zones"),
            (F.max("own") > 0).alias("_is_long"),
            (F.max("_weight") > samples_per_segment).alias("_pile"),
        )
        .filter("_is_long OR _pile")
    )
