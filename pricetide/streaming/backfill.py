"""Backfill a streaming job from a stored table, in micro-batches of bounded size.

Order-independent jobs stream the table's files in place. Those files don't preserve publication order or source CSV
file boundaries, so for jobs that depend on either, a table larger than one batch is first partitioned into slices.
The slices are then moved into a landing folder one at a time.
"""

from collections.abc import Callable
from math import ceil

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.functions.numbers import epoch_micros
from pricetide.schemas import TABLE_SCHEMAS
from pricetide.sources.files import join_path, exists, move
from pricetide.sources.formats import stored_bytes
from pricetide.sources.scratch import create_scratch_folder, scratch_scope
from pricetide.sources.tables import (
    read_table,
    stream_parquet,
    stream_table,
    table_path,
)
from pricetide.streaming.job import StreamJob

BATCH_BYTES_SETTING = "spark.pricetide.maxBatchBytes"

_DEFAULT_BATCH_BYTES_PER_CORE = 128 * 1024 * 1024

# Takes a DataFrame and a slice count, and adds a `slice` column with values in [0, count).
SlicingFn = Callable[[DataFrame, int], DataFrame]


def in_publication_order(rows: DataFrame, slices: int) -> DataFrame:
    timestamped_df = rows.withColumn("moment", epoch_micros(F.col("published_at")))
    discretizer = QuantileDiscretizer(
        numBuckets=slices,
        inputCol="moment",
        outputCol="slice",
        relativeError=0.1 / slices,
    )
    return (
        discretizer.fit(timestamped_df)
        .transform(timestamped_df)
        .select(*rows.columns, F.col("slice").cast("int"))
    )


def as_whole_files(lines: DataFrame, slices: int) -> DataFrame:
    return lines.withColumn("slice", F.pmod(F.xxhash64("file_name"), F.lit(slices)))


def _batch_bytes(spark: SparkSession) -> int:
    default = spark.sparkContext.defaultParallelism * _DEFAULT_BATCH_BYTES_PER_CORE
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(default)))


def backfill(
    job: StreamJob, data_dir: str, table: str, slicing_fn: SlicingFn | None = None
) -> DataFrame:
    """Replay an entire table through a job that has not run yet, then flush the job and return its result."""
    spark = job.spark
    max_batch_bytes = _batch_bytes(job.spark)
    if slicing_fn is None:
        job.catch_up(stream_table(spark, data_dir, table, max_batch_bytes))
    elif (
        num_slices := ceil(
            stored_bytes(spark, table_path(data_dir, table)) / max_batch_bytes
        )
    ) <= 1:
        job.catch_up(stream_table(spark, data_dir, table))
    else:
        with scratch_scope():
            staging_dir = join_path(create_scratch_folder(spark, "backfill"), "slices")
            landing_dir = create_scratch_folder(spark, "landing")
            sliced_df = slicing_fn(read_table(spark, data_dir, table), num_slices)
            sliced_df.hint("rebalance", "slice").write.parquet(
                staging_dir, partitionBy="slice"
            )
            for partition in (f"slice={slice_id}" for slice_id in range(num_slices)):
                if exists(spark, join_path(staging_dir, partition)):
                    move(
                        spark,
                        join_path(staging_dir, partition),
                        join_path(landing_dir, partition),
                    )
                    job.catch_up(
                        stream_parquet(
                            spark, join_path(landing_dir, "*"), TABLE_SCHEMAS[table]
                        )
                    )
    job.flush()
    return job.result()
