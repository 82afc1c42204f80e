"""Tests for near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from itertools import pairwise
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from pricetide.llm import near_duplicates, queries
from pricetide.llm.bottom_k import SimilaritySettings
from pricetide.llm.components import connected_components
from pricetide.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from pricetide.llm.steps import salted_join, store_counts
from pricetide.sources.tables import create_small_dataframe
from tests.llm import brute_force, corpus
from tests.support import assert_same_rows, rows_of, settings

MANY_TASKS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def test_query_matches_brute_force(spark, texts, texts_dir):
    assert_same_rows(
        queries.near_duplicates(spark, texts_dir),
        brute_force.find_near_duplicates(texts, size=4),
    )


@pytest.mark.usefixtures("as_if_huge")
def test_finds_all_near_duplicates_in_large_groups_chains_and_shared_passages(spark):
    rng = random.Random(4)
    original, passage, long_doc = (
        corpus.generate_words(rng, length) for length in (150, 80, 600)
    )
    word_lists = [
        corpus.mutate_words(rng, original, rng.randrange(8)) for _ in range(400)
    ]
    word_lists += [
        passage + corpus.generate_words(rng, rng.randrange(60)) for _ in range(200)
    ]
    word_lists += [long_doc[start : start + 200] for start in range(0, 400, 20)]
    # Sharing 80 of 100 shingles is exactly at the similarity threshold; 79 is just below it.
    for prefix_length in (84, 83) * 10:
        full_doc = [
            f"{word}{i}" for i, word in enumerate(corpus.generate_words(rng, 104))
        ]
        word_lists += [full_doc, full_doc[:prefix_length]]
    word_lists += [
        ["Short", "one"],
        ["short", "ONE"],
        ["short"],
        ["la"] * 5,
        ["la"] * 50,
        [],
        [],
    ]
    texts = dict(
        zip(
            rng.sample(range(-500, 500), len(word_lists)),
            map(" ".join, word_lists),
            strict=True,
        )
    )

    pair_counts = []

    def spy_on_links(pairs, *args, original_fn=near_duplicates._links):
        pair_counts.append(pairs.count())
        return original_fn(pairs, *args)

    with patch.object(near_duplicates, "_links", spy_on_links):
        groups_df = near_duplicate_groups(corpus.create_docs_df(spark, texts.items()))
    assert_same_rows(groups_df, brute_force.find_near_duplicates(texts, size=5))
    assert sum(pair_counts) < 10 * len(texts)


def test_borderline_duplicates_are_not_compared_with_every_group_member(spark):
    # Synthetic corpus: one original document and copies with up to five words replaced.
    rng = random.Random(8)
    original = [f"word{i}" for i in range(150)]
    texts = {0: " ".join(original)}
    for doc_id in range(1, 1500):
        replaced_positions = rng.sample(range(150), rng.choice([1, 2, 4, 4, 5]))
        texts[doc_id] = " ".join(
            f"new{doc_id}" if i in replaced_positions else word
            for i, word in enumerate(original)
        )
    pair_counts = []

    def spy_on_links(pairs, *args, original_fn=near_duplicates._links):
        pair_counts.append(pairs.count())
        return original_fn(pairs, *args)

    def override_typicality(candidates, original_fn=near_duplicates._pairs_with_hubs):
        """Simulate sketches that rank the original as the least typical document."""
        return original_fn(
            candidates.withColumn("typicality", F.expr("if(doc_id = 0, 0, typicality)"))
        )

    with patch.multiple(
        near_duplicates, _links=spy_on_links, _pairs_with_hubs=override_typicality
    ):
        groups_df = near_duplicate_groups(
            corpus.create_docs_df(spark, texts.items()),
            SimilaritySettings(shingle_words=4),
        )
    assert_same_rows(groups_df, brute_force.find_near_duplicates(texts, size=4))
    assert sum(pair_counts) < 10 * len(texts)


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    rows = [
        (5, "a b c"),
        (3, "A  b c"),
        (3, "A  b c"),
        (None, "a b c"),
        (7, None),
        (8, None),
    ]
    rows += [(9, "x"), (9, "y"), (10, "y")]
    deduplicated_df = drop_near_duplicates(
        corpus.add_conflicting_columns(corpus.create_docs_df(spark, rows))
    )
    assert_same_rows(
        deduplicated_df,
        [(*rows[i], *corpus.CONFLICTING_COLUMNS) for i in (1, 3, 4, 5, 6, 7)],
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(corpus.create_docs_df(spark, [])).collect() == []


def test_lower_false_negative_rate_lowers_candidate_threshold():
    assert (
        SimilaritySettings(miss_chance=1e-12).least_agreement
        < SimilaritySettings().least_agreement
        < 0.8 * SimilaritySettings().sketch_size
    )


def test_connected_components_handles_chains_and_stars_across_partitions(spark):
    rng = random.Random(6)
    chain = rng.sample(range(1000), 40)
    edges = [
        *pairwise(chain),
        *((5000, leaf) for leaf in range(2000, 2300)),
        (7000, 7001),
        (7001, 7000),
    ]
    with settings(spark, MANY_TASKS_CONF):
        actual = dict(
            rows_of(
                connected_components(
                    create_small_dataframe(spark, edges, "a long, b long"),
                    edges_per_task=50,
                )
            )
        )
    assert actual == brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(9000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    counts = store_counts(skewed_df.groupBy("key").count())
    with settings(spark, MANY_TASKS_CONF):
        joined = salted_join(skewed_df, counts.table, ["key"], "id", counts)
        joined = joined.selectExpr("*", "spark_partition_id() AS task").toArrow()
    assert_same_rows(joined.drop_columns("task"), skewed_df.join(counts.table, "key"))
    assert joined.to_pandas()["task"].value_counts().max() < 9000 / 4
