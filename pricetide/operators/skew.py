"""Hot key detection, partition sizing and skew-aware joins."""

from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pricetide.sources.scratch import materialize, materialize_with_metrics

MIN_HOT_ROWS_SETTING = "spark.pricetide.minHotKeyRows"
BROADCAST_BYTES_SETTING = "spark.pricetide.maxBroadcastBytes"
ROWS_PER_TASK_SETTING = "spark.pricetide.rowsPerTask"

_DEFAULT_MIN_HOT_ROWS = 50_000
_DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
_DEFAULT_ROWS_PER_TASK = 400_000
_MAX_FILTER_KEYS = 100
_MAX_PARTITIONS = 8_192
_SEGMENTS_PER_HOT_SHARE = 8


def _required_task_count(spark: SparkSession, row_count: int) -> int:
    return ceil(
        row_count
        / int(spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK)))
    )


def repartition_by_size(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by `keys` for about `row_count` rows. A later sort, window or aggregation reuses the shuffle.

    Spark caps the partition count by configuration and then coalesces by compressed size, so memory per task grows
    with the table. This scales the partition count instead. A table that fits in one task per core is unchanged.
    """
    spark = df.sparkSession
    task_count = _required_task_count(spark, row_count)
    fits_default_parallelism = task_count <= min(
        spark.sparkContext.defaultParallelism, target_partition_count(spark)
    )
    return df if fits_default_parallelism else df.repartition(task_count, *keys)


def target_partition_count(spark: SparkSession, row_count: int = 0) -> int:
    """Return the shuffle partition count, increased if `row_count` requires it and capped at `_MAX_PARTITIONS`.

    Regardless of its size, a table has at most twice this many hot keys and 16 times this many segments.
    """
    return min(
        max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            _required_task_count(spark, row_count),
        ),
        _MAX_PARTITIONS,
    )


@dataclass(frozen=True)
class KeySkew:
    """Key skew statistics for a table. A key is hot if its row count exceeds half the average rows per task."""

    hot_above: int
    largest_key_rows: int
    total_rows: int = 0

    @property
    def is_skewed(self) -> bool:
        return self.largest_key_rows > self.hot_above

    @property
    def segment_rows(self) -> int:
        """Target segment size. Segments are hash-partitioned, so they must be much smaller than a task to balance load."""
        return self.hot_above // _SEGMENTS_PER_HOT_SHARE + 1


def _key_counts(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count("*").alias("_rows"))


def measure_key_skew(df: DataFrame, key: str) -> KeySkew:
    """Measure skew from per-key row counts. Only the key column is read, and only the total and maximum are collected."""
    spark = df.sparkSession
    # Observing the counts avoids the second shuffle that aggregating them would require.
    observation = Observation()
    counts = _key_counts(df, key).observe(
        observation, F.sum("_rows").alias("total"), F.max("_rows").alias("largest")
    )
    counts.write.format("noop").mode("overwrite").save()
    total_rows = observation.get["total"] or 0
    largest_key_rows = observation.get["largest"] or 0
    min_hot_rows = int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(_DEFAULT_MIN_HOT_ROWS)))
    return KeySkew(
        max(
            min_hot_rows, total_rows // (2 * target_partition_count(spark, total_rows))
        ),
        largest_key_rows,
        total_rows,
    )


def collect_filter_keys(df: DataFrame, key: str) -> list | None:
    """Collect the distinct non-null keys, or return None if there are too many to push down as a scan filter."""
    keys = df.select(key).dropna().distinct().take(_MAX_FILTER_KEYS + 1)
    return [value for (value,) in keys] if len(keys) <= _MAX_FILTER_KEYS else None


def _estimated_size_bytes() -> Column:
    return F.coalesce(F.sum(F.octet_length(F.to_json(F.struct("*")))), F.lit(0))


class JoinSide(NamedTuple):
    """A materialized join input with its size metrics."""

    stored: DataFrame
    is_small: bool
    measured: dict

    @property
    def rows(self) -> DataFrame:
        """The DataFrame to join, with a broadcast hint only if it is within the broadcast threshold."""
        return F.broadcast(self.stored) if self.is_small else self.stored


def stage_for_join(df: DataFrame, **aggregates: Column) -> JoinSide:
    """Materialize a join input, computing its estimated size and any extra `aggregates` in the same pass."""
    max_broadcast_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )
    materialized, metrics = materialize_with_metrics(
        df, bytes=_estimated_size_bytes(), **aggregates
    )
    return JoinSide(materialized, metrics["bytes"] <= max_broadcast_bytes, metrics)


def skew_aware_join(
    df: DataFrame, lookup: DataFrame | JoinSide, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table with one row per key, without shuffling all of a hot key's rows to one task.

    A small lookup table is broadcast. Otherwise only its hot key rows, bounded by `target_partition_count`, are
    broadcast, and the remaining keys use a shuffle join. `how` is 'inner', 'left' or 'left_semi'.
    """
    lookup_side = lookup if isinstance(lookup, JoinSide) else stage_for_join(lookup)
    if lookup_side.is_small or not (skew := measure_key_skew(df, join_key)).is_skewed:
        return df.join(lookup_side.rows, join_key, how)

    hot_counts = _key_counts(df, join_key).filter(F.col("_rows") > skew.hot_above)
    hot_keys = F.broadcast(
        materialize(hot_counts.select(F.col(join_key).alias("_hot_key")))
    )
    is_hot = F.col(join_key).eqNullSafe(F.col("_hot_key"))
    hot_lookup = F.broadcast(lookup_side.rows.join(hot_keys, is_hot, "left_semi"))
    hot_joined = df.join(hot_keys, is_hot, "left_semi").join(hot_lookup, join_key, how)
    return (
        df.join(hot_keys, is_hot, "left_anti")
        .join(lookup_side.rows, join_key, how)
        .unionByName(hot_joined)
    )
