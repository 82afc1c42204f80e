"""Helpers for long-running jobs: checkpointing of intermediate results and salted joins for skewed keys."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.operators.skew import target_partition_count
from pricetide.sources.files import join_path
from pricetide.sources.scratch import (
    materialize,
    materialize_with_metrics,
    create_scratch_folder,
    scratch_scope,
)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SALTS_PER_TASK = 8
_MIN_ROWS_PER_SALT = 32


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager cleanup of shuffle files, which are never read again once a table is written."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def store(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame in the shared checkpoint directory to limit recomputation after executor loss."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df)


def store_with_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Materialize the DataFrame like `store`, and also return aggregate metrics collected during the write."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize_with_metrics(df, **metrics)


def run_with_cleanup(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Run a multi-step job, materialize its result, and delete its intermediate checkpoints."""
    output_path = join_path(create_scratch_folder(spark, "outcome"), "rows")
    with scratch_scope():
        result = job()
        with _shuffle_cleanup_enabled(spark):
            result.write.parquet(output_path)
    return spark.read.schema(result.schema).parquet(output_path)


class KeyCounts(NamedTuple):
    """A table with a row `count` per key, and upper bounds on the sum and maximum of those counts."""

    table: DataFrame
    total: int
    largest: int


def store_counts(counts: DataFrame) -> KeyCounts:
    stored, metrics = store_with_metrics(
        counts, total=F.sum("count"), largest=F.max("count")
    )
    return KeyCounts(stored, metrics["total"] or 0, metrics["largest"] or 0)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    salt_by: str,
    counts: KeyCounts,
    how: str = "inner",
) -> DataFrame:
    """Join on `keys`, salting hot keys with a hash of the left side's `salt_by` column to spread them across tasks.

    A key is hot if it has more than an eighth of the average rows per task, so there are at most eight hot keys per
    shuffle partition, and only those are broadcast. Their rows in `right` are replicated once per salt. `how` must be
    'inner', 'left' or 'left_semi'.
    """
    rows_per_salt = max(
        _MIN_ROWS_PER_SALT,
        counts.total / (_SALTS_PER_TASK * target_partition_count(left.sparkSession)),
    )
    if counts.largest <= rows_per_salt:
        return left.join(right, keys, how)
    salts_per_key = F.ceil(F.col("count") / rows_per_salt).alias("salts")
    hot_keys = F.broadcast(
        counts.table.filter(F.col("count") > rows_per_salt).select(*keys, salts_per_key)
    )
    n_salts = F.coalesce("salts", F.lit(1))
    salted_left = left.join(hot_keys, keys, "left").withColumn(
        "salt", F.pmod(F.xxhash64(salt_by), n_salts)
    )
    salted_right = right.join(hot_keys, keys, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted_left.drop("salts")
        .join(salted_right.drop("salts"), [*keys, "salt"], how)
        .drop("salt")
    )
