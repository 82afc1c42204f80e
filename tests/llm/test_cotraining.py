"""Tests for the co-trained classifier, including evaluation on held-out labels."""

import random

import numpy as np
import pyarrow as pa
import pytest

from pricetide.llm import queries
from pricetide.llm.cotraining import (
    CoTrainingSettings,
    filter_by_quality,
    with_quality_scores,
)
from pricetide.llm.views import extract_view_features
from pricetide.sources.tables import create_small_dataframe
from tests.llm import corpus
from tests.support import assert_same_rows

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def test_scores_are_accurate_and_calibrated_on_held_out_labels(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.1")
    labels_df = queries.read(spark, data_dir, "labels")
    queries.read(spark, data_dir, "documents").repartition(8).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    scores = queries.quality_scores(
        spark, corpus.write(tmp_path, "labels", labels_df.where("doc_id % 2 = 0"))
    ).toPandas()
    assert sorted(scores["doc_id"]) == sorted(
        row["doc_id"] for row in corpus.read_records(tmp_path, "documents")
    )
    held_out = scores.merge(labels_df.where("doc_id % 2 = 1").toPandas())
    for target in ("quality", "toxic"):
        assert ((held_out[f"{target}_score"] > 0.5) == held_out[target]).mean() > 0.98
        assert held_out[f"{target}_score"].mean() == pytest.approx(
            held_out[target].mean(), abs=0.015
        )
    assert held_out.query("quality == 1 and toxic == 0")["kept"].mean() > 0.99
    assert held_out.query("quality == 0 or toxic == 1")["kept"].mean() < 0.05


def test_text_view_learns_unlabelled_spam_from_page_view_pseudo_labels(spark):
    # Synthetic pages: a content farm has pill spam and watch spam, but only the pill pages are labelled.
    rng = random.Random(8)
    source_topics = [
        ("library", "essay"),
        ("farm", "pills"),
        ("library", "essay"),
        ("farm", "watch"),
    ]
    rows = [
        (
            doc_id,
            " ".join([source_topics[doc_id % 4][1], *corpus.generate_words(rng, 30)]),
            source_topics[doc_id % 4][0],
        )
        for doc_id in range(2000)
    ]
    rows += [
        (doc_id, " ".join(corpus.generate_words(rng, 31)), "library")
        for doc_id in range(2000, 2400)
    ]
    docs_df = create_small_dataframe(
        spark, rows, "doc_id long, text string, source string"
    )
    seed_labels = [
        (doc_id, int(source == "library"), 0)
        for doc_id, text, source in rows[1000:2200]
        if "watch" not in text
    ]

    def compute_watch_text_score(exchanges: int) -> float:
        scored_df = with_quality_scores(
            docs_df,
            create_small_dataframe(spark, seed_labels, LABELS_SCHEMA),
            CoTrainingSettings(exchanges=exchanges),
        )
        return (
            scored_df.where("text LIKE 'watch%'")
            .selectExpr("avg(quality_text_score)")
            .first()[0]
        )

    assert compute_watch_text_score(exchanges=0) > 0.8
    assert compute_watch_text_score(exchanges=2) < 0.2


def test_document_features_are_independent_of_batch():
    texts = [*corpus.EDGE_CASE_TEXTS, "one", "one one", "word " * 100_000]
    batch_features = extract_view_features(
        pa.array(texts), pa.array([[7]] * len(texts))
    )
    for i, text in enumerate(texts):
        doc_features = extract_view_features(
            pa.array([text], pa.string()), pa.array([[7]])
        )
        assert all(
            doc_features[view][0] == batch_features[view][i] for view in doc_features
        )


ROWS = [(1, "good"), (1, "good"), (None, "no id"), (2, None), (3, " "), (4, "fine")]
EDGE_CASE_LABELS = [
    (1, 1, None),
    (1, 1, 0),
    (4, 0, 0),
    (4, 1, 0),
    (None, 0, 1),
    (99, 0, 1),
    (3, 7, 7),
]


@pytest.mark.parametrize("labels", [[], EDGE_CASE_LABELS])
def test_filter_drops_only_blank_texts_with_few_or_no_valid_labels(spark, labels):
    docs_df = corpus.add_conflicting_columns(
        corpus.create_docs_df(spark, ROWS)
    ).selectExpr("*", "string(NULL) AS source")
    filtered_df = filter_by_quality(
        docs_df,
        create_small_dataframe(spark, labels, LABELS_SCHEMA),
        CoTrainingSettings(exchanges=1),
    )
    assert_same_rows(
        filtered_df,
        [(*ROWS[i], *corpus.CONFLICTING_COLUMNS, None) for i in (0, 1, 2, 5)],
    )


def test_empty_input_returns_no_scores(spark):
    labels_df = create_small_dataframe(spark, [(1, 1, 0)], LABELS_SCHEMA)
    scored_df = with_quality_scores(
        corpus.create_docs_df(spark, []), labels_df, CoTrainingSettings(exchanges=1)
    )
    assert np.shape(scored_df.toPandas()) == (0, 9)
