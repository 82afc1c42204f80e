"""Helpers for building small tables and for comparing results."""

import io
import math
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from pricetide.schemas import TABLE_SCHEMAS
from pricetide.sources.files import mark_finished


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_plan_text(df: DataFrame) -> str:
    explain_conf = {"spark.sql.maxMetadataStringLength": "2000"}
    with settings(df.sparkSession, explain_conf), redirect_stdout(
        io.StringIO()
    ) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def counting_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs run in the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setJobGroup(group_id, "counted")
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


def to_arrow_table(table_name: str, records: Iterable[dict]) -> pa.Table:
    """Convert records to an Arrow table with the named input table's schema. Missing fields become null."""
    return pa.Table.from_pylist(
        list(records), schema=to_arrow_schema(TABLE_SCHEMAS[table_name])
    )


def write_table(data_dir: Path, table_name: str, records: Iterable[dict]) -> None:
    pq.write_table(
        to_arrow_table(table_name, records), data_dir / f"{table_name}.parquet"
    )


def run_sql(data_dir: Path, sql: str) -> pa.Table:
    """Run a SQL query in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(sql).to_arrow_table()


def rows_of(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns), strict=True))
    return [tuple(row) for row in table]


def _sort_key(row: tuple) -> tuple:
    """Return a sort key with non-float values first, so floating-point error can't reorder otherwise distinct rows."""
    exact_values = [repr(None if isinstance(value, float) else value) for value in row]
    return exact_values, [
        f"{value + 0.0:.5e}" if isinstance(value, float) else "" for value in row
    ]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both inputs are equal as multisets of rows, comparing floats within `tolerance`."""
    actual, expected = (
        sorted(rows_of(table), key=_sort_key) for table in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        for a, b in zip(actual_row, expected_row, strict=True):
            both_floats = isinstance(a, float) and isinstance(b, float)
            is_equal = (
                math.isclose(a, b, rel_tol=1e-11, abs_tol=tolerance)
                if both_floats
                else a == b
            )
            assert is_equal, f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: Path, sql: str) -> None:
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} instead of {expected.column_names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} instead of {expected.schema.types}"
    assert_same_rows(actual, expected)


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_before_marking(
    folder_part: str, module: str = "pricetide.sources.batched"
) -> Iterator[None]:
    """Simulate a crash after a matching directory's data files are written but before its completion marker is."""

    def mark_or_raise(spark: SparkSession, folder: str, note: str = "") -> None:
        if folder_part in folder:
            raise Stopped(folder)
        mark_finished(spark, folder, note)

    with patch(f"{module}.mark_finished", mark_or_raise):
        yield
