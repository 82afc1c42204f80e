"""Tests for the language model: exact counts, normalized probabilities and gains from context on held-out texts."""

import random
import zlib

import numpy as np
import pytest

from pricetide.llm import queries
from pricetide.llm.language_model import LanguageModel, TrainingSettings
from pricetide.llm.maxent import MaxEntModel, ModelShape
from tests.llm import brute_force, corpus
from tests.support import assert_same_rows

SMALL_MODEL_SETTINGS = TrainingSettings(
    ModelShape(width=4, row_bits=8), phases=2, head_tokens=12
)


def test_query_has_exact_unigram_baseline_and_beats_it_on_held_out_texts(
    spark, texts, texts_dir
):
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in texts}
    baseline = brute_force.compute_unigram_scores(
        list(texts.values()),
        [text for doc_id, text in texts.items() if not held_out[doc_id]],
    )
    scores = queries.language_model_scores(spark, texts_dir).toArrow()
    expected = [
        (doc_id, held_out[doc_id], *metrics)
        for doc_id, metrics in zip(texts, baseline, strict=True)
    ]
    assert_same_rows(scores.drop_columns("score"), expected)
    held_out_scores = scores.to_pandas().query("held_out and n_tokens > 50")
    assert (held_out_scores["score"] > held_out_scores["base_score"]).mean() > 0.95
    assert (scores["score"].to_numpy() < 0).all()


def test_slot_probabilities_sum_to_one_in_any_context():
    rng = np.random.default_rng(0)
    shape = SMALL_MODEL_SETTINGS.shape
    model = MaxEntModel(
        shape,
        rng.uniform(1, 9, shape.slots),
        np.zeros((shape.rows, shape.width), np.float32),
    )
    model.learn(rng.integers(0, 5, 20_000), np.array([20_000]))
    for context in ([], [3], [1, 4, 15]):
        slots = np.array([[*context, slot] for slot in range(shape.slots)])
        log_probs = model.log_probabilities(
            slots.ravel(), np.full(shape.slots, len(context) + 1)
        )
        assert np.exp(log_probs.reshape(slots.shape)[:, -1]).sum() == pytest.approx(
            1, abs=1e-5
        )


def test_skip_gram_feature_learns_non_adjacent_dependency():
    rng = np.random.default_rng(1)
    first, middle = rng.integers(0, 16, (2, 60_000))
    slots = np.column_stack([first, middle, first]).ravel()
    lengths = np.full(60_000, 3)

    def compute_last_token_probability(features) -> float:
        shape = ModelShape(4, features, row_bits=10)
        model = MaxEntModel(shape, np.ones(16), np.zeros((shape.rows, 4), np.float32))
        model.learn(slots[3000:], lengths[1000:])
        return np.exp(
            model.log_probabilities(slots[:3000], lengths[:1000])[2::3].mean()
        )

    assert compute_last_token_probability(((1,),)) < 0.07
    assert compute_last_token_probability(((1,), (2,))) > 0.8


def test_scores_depend_on_word_order_and_tail_tokens_are_in_vocabulary(spark):
    rng = random.Random(5)
    train_texts = [
        f"the cat sat on the mat {' '.join(corpus.generate_words(rng, 2))}"
        for _ in range(300)
    ] * 2
    rows = [
        (1, "The cat sat on the mat"),
        (2, "mat the on sat cat the"),
        (None, train_texts[0]),
        (3, "unseen"),
        (3, None),
    ]
    model = LanguageModel.train(
        corpus.create_docs_df(spark, enumerate(train_texts)), SMALL_MODEL_SETTINGS
    )
    scores_df = model.score(
        corpus.add_conflicting_columns(corpus.create_docs_df(spark, rows * 2))
    )
    baseline = brute_force.compute_unigram_scores(
        [text for _, text in rows], train_texts
    )
    assert len(model.head) <= SMALL_MODEL_SETTINGS.head_tokens
    assert_same_rows(
        scores_df.drop("score"),
        [
            (doc_id, *metrics)
            for (doc_id, _), metrics in zip(rows, baseline, strict=True)
        ]
        * 2,
    )
    rows_by_id = {row.doc_id: row for row in scores_df.collect()}
    assert rows_by_id[1].score > rows_by_id[1].base_score > rows_by_id[2].score


def test_handles_empty_input(spark):
    model = LanguageModel.train(corpus.create_docs_df(spark, []), SMALL_MODEL_SETTINGS)
    assert model.score(corpus.create_docs_df(spark, [])).collect() == []
    assert_same_rows(
        model.score(corpus.create_docs_df(spark, [(1, "a")])),
        [(1, 2, 0, 0, 0.0, 2 * np.log10(1 / 16))],
        1e-6,
    )
