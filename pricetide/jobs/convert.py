"""Ingest a delivery of price CSV files: write valid rows as Parquet and quarantine malformed lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.functions.csv_fields import FieldFormats
from pricetide.functions.numbers import exact_sum
from pricetide.functions.totals import price_aggregates, time_range
from pricetide.sources.deliveries import accepted_rows, judge_lines, rejected_lines
from pricetide.sources.files import join_path
from pricetide.sources.formats import publish
from pricetide.sources.lines import read_lines
from pricetide.sources.scratch import materialize

PRICES = "prices.parquet"
QUARANTINE = "quarantine.parquet"
OVERSIZED_VOLUMES = "oversized_volumes.parquet"


def convert_delivery(
    spark: SparkSession,
    source: str,
    output: str,
    formats: FieldFormats = FieldFormats(),
) -> DataFrame:
    """Write valid rows as Snappy-compressed Parquet and return a summary of the written rows per source file.

    A `total_volume` that overflows 64 bits is null in the summary; its exact value is in `oversized_volumes.parquet`.
    """
    lines = read_lines(spark, source)
    valid_df = accepted_rows(judge_lines(*lines, formats), "file_name", "line_id")
    prices = publish(valid_df, join_path(output, PRICES), "price rows")
    # Add a placeholder row per file so that files with no valid rows still appear in the report.
    padded_df = prices.unionByName(
        lines.rows.select("file_name").distinct(), allowMissingColumns=True
    )
    counts = [
        F.count("line_id").alias("row_count"),
        F.count_distinct("name").alias("ticker_count"),
    ]
    exact_volume = exact_sum("volume").alias("exact_volume")
    file_stats = materialize(
        padded_df.groupBy("file_name").agg(
            *counts, *time_range(), *price_aggregates(), exact_volume
        )
    )
    overflow_df = file_stats.filter(F.col("total_volume").isNull()).select(
        "file_name", "exact_volume"
    )
    publish(
        overflow_df,
        join_path(output, OVERSIZED_VOLUMES),
        "files whose total volume exceeds 64 bits",
    )
    return file_stats.drop("exact_volume")


def quarantine_delivery(
    spark: SparkSession,
    source: str,
    output: str,
    formats: FieldFormats = FieldFormats(),
) -> DataFrame:
    """Write malformed lines and their rejection reasons to the quarantine table, and return it."""
    rejected_df = rejected_lines(judge_lines(*read_lines(spark, source), formats))
    return publish(rejected_df, join_path(output, QUARANTINE), "rejected lines")
