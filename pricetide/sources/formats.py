"""CSV and Parquet sources and sinks for well-formed tables, such as intermediate outputs shared between jobs.

External files, which may be malformed, are read through `pricetide.sources.deliveries` instead.
"""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from pricetide.functions.numbers import nullify_non_finite, sum_or_zero
from pricetide.sources.files import (
    check_safe_to_overwrite,
    exists,
    read_completion_marker,
    mark_finished,
)

log = logging.getLogger(__name__)

MULTI_LINE_SETTING = "spark.pricetide.csvMultiLine"

_MULTI_LINE = "values hold line breaks"
_SINGLE_LINE = "one row per line"
# Lossless RFC 4180 quoting. Spark's defaults escape with a backslash, trim whitespace on write, and
# drop NUL characters inside quotes.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Accept Python's representations of NaN and infinity. Java's are parsed regardless of these options.
_NON_FINITE_OPTIONS = {"nanValue": "nan", "positiveInf": "inf", "negativeInf": "-inf"}


def is_parquet(location: str) -> bool:
    """Return whether the location ends in `.parquet`. All other locations are treated as CSV."""
    return location.rstrip("/").endswith(".parquet")


def write_csv(frame: DataFrame, location: str) -> None:
    """Write CSV files with a header, overwriting any previous output. Non-finite numbers are written as null.

    The completion marker records whether any value contains a line break.
    """
    check_safe_to_overwrite(frame.sparkSession, location)
    row_text = F.concat_ws(
        "",
        *(
            frame[field.name]
            for field in frame.schema
            if isinstance(field.dataType, StringType)
        ),
    )
    observation = Observation()
    observed_df = frame.observe(
        observation,
        F.count_if(row_text.contains("\n") | row_text.contains("\r")).alias("breaks"),
    )
    nullify_non_finite(observed_df).write.mode("overwrite").options(**_CSV_DIALECT).csv(
        location
    )
    mark_finished(
        frame.sparkSession,
        location,
        _MULTI_LINE if observation.get["breaks"] else _SINGLE_LINE,
    )


def _is_multiline_csv(spark: SparkSession, location: str) -> bool:
    marker = read_completion_marker(spark, location)
    return (
        marker == _MULTI_LINE
        if marker
        else spark.conf.get(MULTI_LINE_SETTING, "false").lower() == "true"
    )


def read_csv(
    spark: SparkSession,
    location: str,
    schema: StructType,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read CSV files that share a header, matching the schema's columns by name and ignoring extra columns.

    A missing column, mismatched header or malformed value fails the read. Large files are split across tasks, except
    in multiline mode. If `multi_line` is None, the mode comes from the marker written by `write_csv`, falling back to
    the `spark.pricetide.csvMultiLine` setting.
    """
    multi_line = (
        _is_multiline_csv(spark, location) if multi_line is None else multi_line
    )

    def build_reader() -> DataFrameReader:
        strict_reader = spark.read.options(enforceSchema=False, mode="FAILFAST")
        return strict_reader.options(
            **_CSV_DIALECT, **_NON_FINITE_OPTIONS, multiLine=multi_line
        )

    header = build_reader().csv(location).columns
    missing_columns = [name for name in schema.names if name not in header]
    if missing_columns:
        raise ValueError(
            f"The header in {location} lacks the columns {', '.join(missing_columns)}."
        )
    # Spark applies a CSV schema by position, so order the fields to match the header.
    file_schema = StructType()
    for name in header:
        file_schema.add(
            name, schema[name].dataType if name in schema.names else "string"
        )
    return nullify_non_finite(
        build_reader().schema(file_schema).csv(location).select(*schema.names)
    )


def write_parquet(
    frame: DataFrame,
    location: str,
    compression: str = "snappy",
    partition_by: Sequence[str] = (),
) -> None:
    """Write Parquet files, overwriting any previous output."""
    check_safe_to_overwrite(frame.sparkSession, location, partition_by)
    writer = frame.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(
        location, partitionBy=list(partition_by) or None, compression=compression
    )


def read_parquet(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with the given schema."""
    return spark.read.schema(schema).parquet(location)


def read_stored(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a table, inferring the format from the location's extension."""
    read = read_parquet if is_parquet(location) else read_csv
    return read(spark, location, schema)


def publish(frame: DataFrame, location: str, what: str = "rows") -> DataFrame:
    """Write the DataFrame in the format inferred from the location's extension, then read it back."""
    observation = Observation()
    write = write_parquet if is_parquet(location) else write_csv
    write(frame.observe(observation, F.count("*").alias("rows")), location)
    log.info("Wrote %d %s to %s.", observation.get["rows"], what, location)
    return read_stored(frame.sparkSession, location, frame.schema)


class OptionalTable(NamedTuple):
    rows: DataFrame
    found: bool


def read_optional(
    spark: SparkSession, location: str, schema: StructType
) -> OptionalTable:
    """Read a table, or return an empty one with the same schema if it doesn't exist. Other errors propagate."""
    if exists(spark, location):
        return OptionalTable(read_stored(spark, location, schema), found=True)
    empty_df = spark.range(0).select(
        *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )
    return OptionalTable(empty_df, found=False)


def list_data_files(spark: SparkSession, location: str | list[str]) -> DataFrame:
    """List a table's data files without opening them, excluding checksums and markers."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(location)
        .drop("content")
    )


def stored_bytes(spark: SparkSession, location: str | list[str]) -> int:
    """Return the total size of a table's data files in bytes."""
    return list_data_files(spark, location).agg(sum_or_zero("length")).collect()[0][0]


def files_fingerprint(spark: SparkSession, location: str) -> str:
    """Return a hash of the table's file metadata, which changes when a data file is added, removed or rewritten."""
    return str(
        list_data_files(spark, location).agg(F.bit_xor(F.xxhash64("*"))).collect()[0][0]
    )
