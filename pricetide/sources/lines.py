"""Read text files as a table of numbered lines: `line_id`, `file_name`, `line_no` and `line_text`.

Large files are read as parallel splits. The first scan counts lines per split; the second adds each line's position
in its split to the line count of the file's preceding splits. The text is never copied or sent through a single task.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetide.functions.csv_fields import is_blank
from pricetide.operators.skew import stage_for_join
from pricetide.schemas import TABLE_SCHEMAS
from pricetide.sources.formats import is_parquet, read_parquet

_SPLIT_COLUMNS = ("file_name", "split_start", "split_length")
_SPLIT_COUNT_SETTING = "spark.sql.files.minPartitionNum"
# Size of the line ID range reserved for each split.
_IDS_PER_SPLIT = 2**33


class Lines(NamedTuple):
    """All lines (`rows`), plus a subset (`openings`) that includes the first non-blank line of every file."""

    rows: DataFrame
    openings: DataFrame


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("_metadata.file_block_length").alias("split_length"),
        F.col("value").alias("line_text"),
    )


def read_lines(spark: SparkSession, location: str) -> Lines:
    """Read text files as numbered lines, or load an existing lines table if the location ends in `.parquet`."""
    if is_parquet(location):
        lines_df = read_parquet(spark, location, TABLE_SCHEMAS["price_csv_lines"])
        return Lines(lines_df, lines_df)
    # Pin this setting: its default varies with the available executors, so the two scans could split files differently.
    if spark.conf.get(_SPLIT_COUNT_SETTING, None) is None:
        spark.conf.set(_SPLIT_COUNT_SETTING, spark.sparkContext.defaultParallelism)
    return number_lines(_with_file_metadata(spark.read.text(location, lineSep="\n")))


def stream_text(
    spark: SparkSession, location: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream lines from text files as they arrive in a folder. Pass each micro-batch to `number_lines`."""
    reader = spark.readStream
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return _with_file_metadata(reader.text(location, lineSep="\n"))


def number_lines(text_df: DataFrame) -> Lines:
    """Number lines that come directly from a file scan. `line_id` is ordered by file name, then line number.

    Evaluating the result fails if the session's file split settings have changed since this call.
    """
    scanned_df = text_df.withColumn("scan_id", F.monotonically_increasing_id())
    non_blank_id = F.when(~is_blank(F.col("line_text")), F.col("scan_id"))
    preceding_window = (
        Window.partitionBy("file_name")
        .orderBy("split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # The unpartitioned window is safe: one row per split is no more than the driver holds to plan the scan.
    splits = stage_for_join(
        scanned_df.groupBy(*_SPLIT_COLUMNS)
        .agg(
            F.min("scan_id").alias("first_scan_id"),
            F.count("*").alias("lines"),
            F.min(non_blank_id).alias("opening_id"),
            F.min_by("line_text", non_blank_id).alias("opening"),
        )
        .withColumn(
            "splits_before", F.row_number().over(Window.orderBy(*_SPLIT_COLUMNS)) - 1
        )
        .withColumn(
            "lines_before", F.coalesce(F.sum("lines").over(preceding_window), F.lit(0))
        )
    )

    def assign_line_numbers(lines_df: DataFrame) -> DataFrame:
        position = F.col("scan_id") - F.col("first_scan_id") + 1
        split_error = F.raise_error(
            F.lit("The files were split differently while they were being read.")
        )
        line_no = F.when(
            position.between(1, F.col("lines")), F.col("lines_before") + position
        ).otherwise(split_error)
        line_id = F.col("splits_before") * _IDS_PER_SPLIT + position
        return lines_df.select(
            line_id.alias("line_id"), "file_name", line_no.alias("line_no"), "line_text"
        )

    first_lines_df = splits.stored.dropna().withColumnsRenamed(
        {"opening_id": "scan_id", "opening": "line_text"}
    )
    return Lines(
        assign_line_numbers(scanned_df.join(splits.rows, list(_SPLIT_COLUMNS), "left")),
        assign_line_numbers(first_lines_df),
    )
