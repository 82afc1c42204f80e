"""Tests for the FM-index and substring deduplication against brute-force search and n-gram counting."""

import random

import numpy as np
import pytest

from pricetide.llm import queries
from pricetide.llm.arrays import lengths_to_offsets
from pricetide.llm.fm_index import FMIndex, WaveletTree
from pricetide.llm.substrings import remove_repeats, with_repeats_removed
from tests.llm import brute_force, corpus
from tests.support import assert_same_rows


def flatten_sequences(sequences: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.array(sum(sequences, []), np.int32), lengths_to_offsets(
        np.array(list(map(len, sequences)))
    )


def test_wavelet_tree_ranks_are_exact_and_size_is_near_entropy():
    symbols = np.minimum(np.random.default_rng(1).zipf(1.5, 20_000), 999)
    counts = np.bincount(symbols)
    tree = WaveletTree(symbols, counts)
    query_symbols = np.arange(1000)
    positions = np.array([[0], [63], [64], [7777], [20_000]])
    expected = [np.bincount(symbols[:stop], minlength=1000) for (stop,) in positions]
    assert (tree.rank(query_symbols, np.tile(positions, 1000)) == expected).all()
    entropy = -np.log2(counts[symbols] / len(symbols)).sum()
    assert tree.bits < entropy + 1.2 * len(symbols)


@pytest.mark.parametrize("seed", range(15))
def test_matching_statistics_match_brute_force(seed):
    rng = random.Random(seed)
    alphabet_size = rng.choice([1, 2, 3, 20])
    indexed_texts = [
        rng.choices(range(alphabet_size), k=rng.randrange(40))
        for _ in range(rng.randint(1, 25))
    ]
    query_texts = indexed_texts[:5] + [
        rng.choices(range(alphabet_size + 1), k=rng.randrange(40)) for _ in range(5)
    ]
    min_counts = [rng.randint(1, 3) for _ in query_texts]

    def find_longest_match_length(suffix: list[int], min_count: int) -> int:
        for size in range(1, len(suffix) + 1):
            if (
                sum(
                    brute_force.windows(text, size).count(tuple(suffix[:size]))
                    for text in indexed_texts
                )
                < min_count
            ):
                return size - 1
        return len(suffix)

    searches = zip(query_texts, min_counts, strict=True)
    expected = [
        find_longest_match_length(text[start:], min_count)
        for text, min_count in searches
        for start in range(len(text))
    ]
    index = FMIndex(*flatten_sequences(indexed_texts), alphabet_size + 1)
    assert (
        index.matching_statistics(
            *flatten_sequences(query_texts), np.array(min_counts)
        ).tolist()
        == expected
    )


def test_query_matches_reference_sql(spark, texts_dir):
    corpus.assert_matches_sql(
        queries.repeated_passages(spark, texts_dir),
        texts_dir,
        queries.REPEATED_PASSAGES_SQL,
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("size", [2, 12, 35])
def test_deduplicates_frequent_passages_and_periodic_texts_across_shards(spark, size):
    rng = random.Random(size)
    frequent_passage, short_passage, repeated_passage = (
        corpus.generate_words(rng, length) for length in (2 * size, size - 1, size)
    )
    passages = [frequent_passage, short_passage] * 60
    word_lists = [
        corpus.generate_words(rng, rng.randrange(size + 5))
        + passage
        + corpus.generate_words(rng, size)
        for passage in passages
    ]
    word_lists += [["la"] * (size + delta) for delta in (-1, 0)] + [
        ["do", "re"] * 5 * size,
        ["mi"] * (size + 1),
    ]
    word_lists += [
        repeated_passage + ["between"] + repeated_passage,
        *(rng.choices("xy", k=100) for _ in range(10)),
    ]
    rows = [
        *enumerate(map(" ".join, word_lists)),
        *[(None, " ".join(corpus.generate_words(rng, 3 * size)))] * 50,
        (0, "the same id"),
    ]
    remaining_words = brute_force.remove_repeated_ngrams(
        [text for _, text in rows], size
    )
    expected = [
        (doc_id, words, len(text.split()) - len(words))
        for (doc_id, text), words in zip(rows, remaining_words, strict=True)
    ]
    result = with_repeats_removed(
        corpus.create_docs_df(spark, rows), size, shard_words=500
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.text.split(), row.n_removed) for row in result], expected
    )


def test_preserves_remaining_text_and_extra_columns(spark):
    rows = [
        (1, "\tKeep  this.\na b\nc  And this. "),
        (2, "a b c"),
        (3, " A b c\n"),
        (4, None),
        (5, ""),
    ]
    docs_df = corpus.add_conflicting_columns(corpus.create_docs_df(spark, rows))
    expected_texts = ["\tKeep  this.\nAnd this. ", "", " A b c\n", None, ""]
    assert_same_rows(
        remove_repeats(docs_df, 3),
        [
            (doc_id, text, *corpus.CONFLICTING_COLUMNS)
            for doc_id, text in enumerate(expected_texts, start=1)
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert with_repeats_removed(corpus.create_docs_df(spark, [])).collect() == []
