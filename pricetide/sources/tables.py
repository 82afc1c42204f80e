"""Readers for the input tables in a data folder, each stored as `<name>.parquet` (a single file or a folder)."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricetide.schemas import TABLE_SCHEMAS
from pricetide.sources.files import join_path


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data folder."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, leaving values unchanged."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_parquet(
    spark: SparkSession,
    location: str,
    schema: StructType,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream existing and new Parquet files from a folder, oldest file first.

    Without `max_batch_bytes`, each micro-batch includes every file that has arrived since the previous one.
    """
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxBytesPerTrigger", max_batch_bytes)
        if max_batch_bytes
        else reader
    ).parquet(location)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream a table with its declared schema."""
    # The file source requires a folder or a glob; a glob with one alternative also matches a single file.
    return stream_parquet(
        spark,
        join_path(data_dir, f"{{{name}.parquet}}"),
        TABLE_SCHEMAS[name],
        max_batch_bytes,
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few records, such as metrics or model weights, using Arrow to avoid Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, schema=to_arrow_schema(schema)), schema
    )
