"""Tests that repetition metrics are exact and the likelihood ratio separates high- from low-quality text."""

import random
import re
from math import log

from pyspark.sql import functions as F

from pricetide.llm import queries
from pricetide.llm.quality_rules import RatioSettings, with_quality_flags
from tests.llm import brute_force, corpus
from tests.support import assert_same_rows, get_plan_text

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_metrics_match_brute_force(spark, texts):
    rng = random.Random(2)
    repetitive_texts = [
        " ".join(rng.choices(["a", "b", "B\n"], k=length)) for length in range(80)
    ]
    rows = [*texts.items(), *((None, text) for text in repetitive_texts * 2)]
    docs_df = corpus.create_docs_df(spark, rows)
    flagged_df = with_quality_flags(docs_df, docs_df.limit(0))
    metric_rows = [
        (doc_id, *brute_force.compute_text_metrics(text)) for doc_id, text in rows
    ]
    expected = [(*metrics, failed, not failed) for *metrics, failed in metric_rows]
    assert_same_rows(flagged_df.select("doc_id", *METRIC_COLUMNS, "kept"), expected)


def test_log_ratio_is_mean_over_unigrams_and_bigrams(spark):
    # The trusted set has a third as many n-grams as the full corpus. Those of "a" occur once in each;
    # those of "!" occur twice in the corpus and never in the trusted set.
    docs_df = corpus.create_docs_df(spark, [(1, "a"), (2, "!"), (3, "!"), (4, None)])
    flagged_df = with_quality_flags(
        docs_df, docs_df.where("doc_id = 1"), RatioSettings(smoothing=1)
    )
    trusted_ratio = log(2 / (1 / 3 + 1))
    untrusted_ratio = log(1 / (2 / 3 + 1))
    assert_same_rows(
        flagged_df.select("doc_id", "log_ratio"),
        [(1, trusted_ratio), (2, untrusted_ratio), (3, untrusted_ratio), (4, None)],
        1e-6,
    )


def test_quality_flags_match_held_out_labels(spark, sample_dir, tmp_path):
    labels_df = queries.read(spark, str(sample_dir), "labels")
    corpus.write(
        tmp_path, "documents", queries.read(spark, str(sample_dir), "documents")
    )
    flagged_df = queries.quality_flags(
        spark, corpus.write(tmp_path, "labels", labels_df.where("doc_id % 2 = 0"))
    )
    held_out = (
        flagged_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id")
        .where("NOT base_failed")
        .collect()
    )
    assert {row.quality for row in held_out} == {0, 1}
    assert all(row.kept == bool(row.quality) for row in held_out)


def test_filter_tokenizes_once_without_python_udfs_or_shuffles(spark, sample_dir):
    plan = get_plan_text(queries.quality_flags(spark, str(sample_dir)).where("kept"))
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    assert plan.count("regexp_extract_all") == 1


def test_extra_columns_are_preserved_and_threshold_is_inclusive(spark):
    docs_df = corpus.add_conflicting_columns(
        corpus.create_docs_df(spark, [(1, "a b c d e f g h i j")])
    )
    (row,) = with_quality_flags(docs_df, docs_df, RatioSettings(threshold=0)).collect()
    assert (row.log_ratio, row.kept) == (0, True)
    assert all(
        row[name] == name for name in corpus.CONFLICTING_COLUMNS if name != "kept"
    )
    assert with_quality_flags(docs_df.where(F.lit(False)), docs_df).collect() == []
