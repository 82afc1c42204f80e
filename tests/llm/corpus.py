"""Synthetic texts and table helpers for the corpus tests."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.sources.tables import create_small_dataframe
from tests.support import assert_same_rows

# Synthetic edge cases covering whitespace, letter case, special tokens and unusual Unicode characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    " Two  WORDS\n",
    "a\u00a0b\u2003c\u3000d \u0085 e \x1c f\x00g",
    "Été E\u0301te\u0301 \u0301 İstanbul ΟΔΟΣ \u212a STRAẞE",
    "\U0001f4c8\U0001f468\u200d\U0001f469 中文\n日本語 あ \u0558a \u2581 x\u2581 y",
    "It's we'll I'M don't.  \n\n  3.14, 1,000; a.b,c... x .y",
    "end<|endoftext|>start  <|endoftext|> x <|startoftext|>\n<|ENDOFTEXT|> <|endoftext",
    "#*$%&|<> line\nline\nline\n \n \nline\r\n",
]

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "doc_key",
    "text_key",
    "spans",
    "count",
    "salt",
    "node",
    "value",
    "own",
    "words",
    "kept",
    "a.b",
]

_SYLLABLES = ["ka", "lo", "mi", "ne", "su", "ta", "ri", "vo", "pe", "du", "sha", "gri"]


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    """Generate random pseudo-words. Shorter words recur more often."""
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def mutate_words(rng: random.Random, words: Sequence[str], n_edits: int) -> list[str]:
    edit_positions = rng.sample(range(len(words)), n_edits)
    return [
        f"{word}{rng.randrange(10**6)}" if i in edit_positions else word
        for i, word in enumerate(words)
    ]


def create_docs_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id long, text string")


def add_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )


def write(output_dir: Path, table_name: str, df: DataFrame) -> str:
    pq.write_table(df.toArrow(), output_dir / f"{table_name}.parquet")
    return str(output_dir)


def read_records(data_dir: Path, table_name: str) -> list[dict]:
    return pq.read_table(data_dir / f"{table_name}.parquet").to_pylist()


def assert_matches_sql(result_df: DataFrame, data_dir: Path | str, sql: str) -> None:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        actual = result_df.toArrow()
        expected = connection.sql(sql).to_arrow_table()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)
