"""Tests for external CSV input, tables published between jobs, and scratch directories."""

import re
from datetime import date
from itertools import product
from pathlib import Path
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pricetide.schemas import PRICES_SCHEMA
from pricetide.sources.formats import (
    MULTI_LINE_SETTING,
    publish,
    read_csv,
    read_optional,
    read_stored,
    stored_bytes,
)
from pricetide.sources.lines import read_lines
from pricetide.sources.scratch import create_scratch_folder, scratch_scope
from pricetide.sources.tables import create_small_dataframe
from tests.support import assert_same_rows, rows_of, settings

HEADER = "date,open,high,low,close,volume,name"
DAY = date(2024, 1, 2)


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    files = {
        "a.csv": [f"a{i}\r" if i % 7 else "" for i in range(3000)],
        "b.csv": ["b1", "b2"],
    }
    for name, file_lines in files.items():
        (tmp_path / name).write_text("\n".join(file_lines) + "\n")
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        lines = read_lines(spark, str(tmp_path)).rows.orderBy("line_id").collect()
    assert [
        (Path(line.file_name).name, line.line_no, line.line_text) for line in lines
    ] == [
        (name, line_no, text)
        for name, file_lines in files.items()
        for line_no, text in enumerate(file_lines, start=1)
    ]


def test_multi_line_setting_allows_line_breaks_in_external_csv_fields(spark, tmp_path):
    (tmp_path / "prices.csv").write_text(f'{HEADER}\n2024-01-02,1,2,3,4,5,"A\nB"\n')
    with settings(spark, {MULTI_LINE_SETTING: "true"}):
        assert rows_of(
            read_stored(spark, str(tmp_path / "prices.csv"), PRICES_SCHEMA)
        ) == [(DAY, 1, 2, 3, 4, 5, "A\nB")]


def test_read_csv_maps_columns_by_header_name(spark, tmp_path):
    path = tmp_path / "prices.csv"
    path.write_text(
        "name,volume,note,close,low,high,open,date\nB,5,x,NaN,-inf,nan,1,2024-01-02\n"
    )
    assert rows_of(read_csv(spark, str(path), PRICES_SCHEMA, multi_line=False)) == [
        (DAY, 1, None, None, None, 5, "B")
    ]
    path.write_text("date,name\n2024-01-02,B\n")
    with pytest.raises(ValueError, match="lacks the columns open"):
        read_csv(spark, str(path), PRICES_SCHEMA)


@pytest.mark.parametrize("name", ["prices.csv", "prices.parquet"])
def test_publish_round_trips_and_overwrites_previous_output(spark, tmp_path, name):
    tickers = [
        " a ",
        " ",
        "NA",
        "null",
        '"',
        '""',
        'a\\"b\\',
        "a,b",
        "#a",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\ta\t",
        "x" * 9000,
    ]
    tickers += map("".join, product('a", \\\n\r\0', repeat=3))
    rows = [
        (
            date(1, 1, 1),
            0.1 + 0.2,
            5e-324,
            -1.7976931348623157e308,
            None,
            -(2**63),
            ticker,
        )
        for ticker in tickers
    ]
    rows += [(date(9999, 12, 31), 1.0, 1.0, 1.0, 1.0, 1, "name"), (None,) * 7]
    publish(
        create_small_dataframe(spark, rows[:1], PRICES_SCHEMA.toDDL()),
        str(tmp_path / name),
    )
    assert_same_rows(
        publish(
            create_small_dataframe(spark, rows, PRICES_SCHEMA.toDDL()),
            str(tmp_path / name),
        ),
        rows,
        tolerance=0,
    )
    assert stored_bytes(spark, str(tmp_path / name)) == sum(
        f.stat().st_size for f in (tmp_path / name).glob("part-*")
    )


def test_publish_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "folder.parquet").mkdir()
    for existing_file in (
        tmp_path / "file.csv",
        tmp_path / "folder.parquet" / "notes.txt",
    ):
        existing_file.write_text("mine")
        with pytest.raises(FileExistsError):
            publish(
                spark.range(1),
                str(tmp_path / existing_file.relative_to(tmp_path).parts[0]),
            )
        assert existing_file.read_text() == "mine"


def test_read_optional_returns_empty_if_missing_and_raises_if_corrupt(spark, tmp_path):
    df, found = read_optional(spark, str(tmp_path / "missing.csv"), PRICES_SCHEMA)
    assert (found, df.schema, df.count()) == (False, PRICES_SCHEMA, 0)

    # Synthetic files, deliberately corrupt.
    (tmp_path / "broken.parquet").write_text("not a Parquet file")
    (tmp_path / "broken.csv").write_text(f"{HEADER}\nsoon,1,2,3,4,5,A\n")
    for name in ("broken.parquet", "broken.csv"):
        with pytest.raises(Py4JJavaError):
            read_optional(spark, str(tmp_path / name), PRICES_SCHEMA).rows.collect()


def test_scratch_scope_removes_only_folders_created_within_it(spark):
    unscoped_dir = Path(urlparse(create_scratch_folder(spark, "test")).path)
    with scratch_scope():
        scoped_dir = Path(urlparse(create_scratch_folder(spark, "test")).path)
        assert scoped_dir.is_dir()
    assert unscoped_dir.is_dir()
    assert not scoped_dir.exists()
