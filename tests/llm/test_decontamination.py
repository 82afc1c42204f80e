"""Tests for detecting benchmark text by exact n-gram match and removing contaminated spans or documents."""

import re

import pytest

from pricetide.llm import queries
from pricetide.llm.decontamination import (
    measure_contamination,
    remove_contaminated_spans,
    drop_contaminated,
)
from pricetide.sources.tables import create_small_dataframe
from tests.llm import brute_force, corpus
from tests.support import assert_same_rows, get_plan_text

QUESTION = "Which of the 12 moons is the largest, and who saw it first?"
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, QUESTION),
    (9, QUESTION),
    (2, "Blue whale"),
    (3, "Été"),
]
BENCHMARK_ITEMS += [(None, "no id"), (4, None), (5, "?!")]
ROWS = [
    (1, "Quiz:\nWHICH of-the 12 moons is the largest and who? Nobody knows."),
    (2, f"{QUESTION} blue  whale, {QUESTION}"),
    (3, "which of the 12 moons is the largest and"),
    (4, " A blue whale_ été ÉTé blue"),
    (4, "clean, under the same id"),
    (None, "it has no id"),
    (6, "blue whale"),
    (6, "blue whale"),
    (7, None),
    (8, ""),
]


@pytest.fixture(scope="module")
def items(spark):
    return create_small_dataframe(spark, BENCHMARK_ITEMS, "item_id long, text string")


@pytest.mark.parametrize("broadcast", [True, False])
def test_benchmark_overlap_matches_brute_force(
    spark, items, tmp_path, request, broadcast
):
    if not broadcast:
        request.getfixturevalue("as_if_huge")
    rows = [
        *ROWS,
        *enumerate([*corpus.EDGE_CASE_TEXTS, f"filler {QUESTION} " * 5000], start=100),
    ]
    corpus.write(tmp_path, "documents", corpus.create_docs_df(spark, rows))
    expected = []
    for doc_id, text in rows:
        n_words, n_matched, item_ids = brute_force.compute_benchmark_overlap(
            text, BENCHMARK_ITEMS
        )
        expected.append(
            (
                doc_id,
                n_words,
                n_matched,
                len(item_ids),
                brute_force.sha256(",".join(sorted(map(str, item_ids)))),
                n_matched > 0,
            )
        )
    assert_same_rows(
        queries.benchmark_overlap(spark, corpus.write(tmp_path, "benchmark", items)),
        expected,
    )


def test_benchmark_overlap_matches_reference_sql(spark, sample_dir):
    result_df = queries.benchmark_overlap(spark, str(sample_dir))
    corpus.assert_matches_sql(result_df, sample_dir, queries.BENCHMARK_OVERLAP_SQL)


def test_removes_only_contaminated_spans(spark, items):
    docs_df = corpus.add_conflicting_columns(
        corpus.create_docs_df(spark, ROWS)
    ).selectExpr("*", "-1 AS n_chars")
    cleaned_texts = [
        "Quiz:\nNobody knows.",
        "",
        ROWS[2][1],
        " A été blue",
        ROWS[4][1],
        "it has ",
        "",
        "",
        None,
        "",
    ]
    expected = [
        (
            doc_id,
            cleaned,
            *corpus.CONFLICTING_COLUMNS,
            -1 if cleaned == original else len(cleaned),
        )
        for (doc_id, original), cleaned in zip(ROWS, cleaned_texts, strict=True)
    ]
    result_df = remove_contaminated_spans(docs_df, items)
    assert not re.search("Python|Arrow|Pandas", get_plan_text(result_df))
    assert_same_rows(result_df, expected)


def test_drops_only_contaminated_documents(spark, items):
    docs_df = corpus.add_conflicting_columns(corpus.create_docs_df(spark, ROWS))
    assert_same_rows(
        drop_contaminated(docs_df, items),
        [(*ROWS[i], *corpus.CONFLICTING_COLUMNS) for i in (2, 4, 8, 9)],
    )


def test_handles_empty_tables(spark, items):
    assert (
        measure_contamination(corpus.create_docs_df(spark, []), items).collect() == []
    )
    assert_same_rows(
        drop_contaminated(corpus.create_docs_df(spark, ROWS), items.limit(0)), ROWS
    )
