"""Tests for encoding, decoding and token counting against the reference tokenizer libraries."""

import random
from itertools import pairwise, product
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from pricetide.llm import bpe, queries
from pricetide.llm.bpe_automaton import Automaton, compile_merges
from pricetide.llm.pieces import resolve_tokenizer_path
from pricetide.llm.token_counts import TokenCounter, with_token_counts
from pricetide.sources.tables import create_small_dataframe
from tests.llm import corpus
from tests.llm.brute_force import sha256
from tests.support import assert_same_rows, get_plan_text, rows_of

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def jumbles() -> list[str]:
    """Generate synthetic texts covering every pair of adjacent character classes."""
    rng = random.Random(3)
    fragments = [
        *" \n\t.,'s1aZ!é\u0301\u00a0\u2028\u3000あ\u2581Σ",
        "  ",
        " the",
        "<|endoftext|>",
        "<|",
    ]
    runs = [char * length for char in "a=0 \nあ" for length in (2, 3, 7, 64, 1001)]
    return (
        ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(4000)]
        + runs
        + corpus.EDGE_CASE_TEXTS[1:]
    )


def merge_by_rank(word: bytes, merges: list[tuple]) -> list[int]:
    tokens = list(word)
    ranks = {merge[:2]: rank for rank, merge in enumerate(merges)}
    while candidates := [
        (ranks[pair], i) for i, pair in enumerate(pairwise(tokens)) if pair in ranks
    ]:
        rank, i = min(candidates)
        tokens[i : i + 2] = [merges[rank][2]]
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_automaton_path_matches_merge_by_rank(seed):
    rng = random.Random(seed)
    vocab = {0: b"\0", 1: b"\1"}
    merges = []
    while len(merges) < 14:
        left, right = rng.choices(
            [token for token in vocab if len(vocab[token]) < 4], k=2
        )
        if vocab[left] + vocab[right] not in vocab.values():
            merges.append((left, right, len(vocab)))
            vocab[len(vocab)] = vocab[left] + vocab[right]
    automaton = Automaton(compile_merges(merges, len(vocab)), vocab)
    for word in (
        bytes(symbols)
        for length in range(10)
        for symbols in product((0, 1), repeat=length)
    ):
        assert automaton.path(word) == merge_by_rank(word, merges)


def test_rejects_out_of_order_merges_and_non_byte_level_tokenizers(spark):
    with pytest.raises(ValueError, match="precedes"):
        compile_merges([(2, 0, 3), (0, 1, 2)], 4)
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(corpus.create_docs_df(spark, []), resolve_tokenizer_path(WORD_LEVEL))


def test_token_ids_match_reference_and_round_trip(spark, jumbles):
    path = resolve_tokenizer_path(BYTE_LEVEL)
    encoded_df = bpe.encode(corpus.create_docs_df(spark, enumerate(jumbles)), path)
    expected = Tokenizer.from_file(path).encode_batch(jumbles, add_special_tokens=False)
    assert dict(rows_of(encoded_df)) == {
        doc_id: encoding.ids for doc_id, encoding in enumerate(expected)
    }
    assert dict(rows_of(bpe.decode(encoded_df, path))) == dict(enumerate(jumbles))


def test_decode_handles_invalid_utf8_and_unknown_ids(spark):
    id_lists = [None, [], [127], [64, None, -1, 60_000, 50256]]
    decoded_df = bpe.decode(
        create_small_dataframe(spark, zip(id_lists), "ids array<int>"),
        resolve_tokenizer_path(BYTE_LEVEL),
    )
    assert rows_of(decoded_df) == [("",), ("",), ("\ufffd",), ("a<|endoftext|>",)]


def test_round_trip_query_hashes_ids_and_text(spark, texts, texts_dir):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_LEVEL))
    ids_by_doc = {
        doc_id: tokenizer.encode(text or "", add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(texts[doc_id] or ""))
        for doc_id, ids in ids_by_doc.items()
    ]
    result_df = queries.bpe_round_trip(spark, texts_dir)
    assert "Exchange" not in get_plan_text(result_df)
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL, PIECES])
def test_chunked_token_counts_match_full_text_counts(jumbles, name):
    path = resolve_tokenizer_path(name)
    if name == PIECES:
        expected = SentencePieceProcessor(model_file=path).encode(jumbles)
    else:
        expected = Tokenizer.from_file(path).encode_batch(
            jumbles, add_special_tokens=False
        )
    counter = TokenCounter(Path(path).read_bytes(), is_json=name != PIECES)
    assert counter.count(pa.array(jumbles), batch_bytes=500).tolist() == list(
        map(len, expected)
    )


def test_rejects_tokenizer_with_tokens_spanning_whitespace():
    whole_text_tokenizer = Tokenizer(models.WordLevel({"?": 0}, unk_token="?"))
    with pytest.raises(ValueError, match="span white space"):
        TokenCounter(whole_text_tokenizer.to_str().encode(), is_json=True)


def test_token_count_query_flags_long_documents(spark, texts, texts_dir):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_LEVEL))
    counts = {
        doc_id: len(tokenizer.encode(text or "", add_special_tokens=False))
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len((texts[doc_id] or "").encode()), count, count > 2048)
        for doc_id, count in counts.items()
    ]
    assert_same_rows(queries.token_counts(spark, texts_dir), expected)


@pytest.mark.parametrize("rows", [[], [(None, "a b"), (1, None), (2, "a"), (2, "a")]])
def test_preserves_all_rows_and_extra_columns(spark, rows):
    docs_df = corpus.add_conflicting_columns(corpus.create_docs_df(spark, rows))
    path = resolve_tokenizer_path(BYTE_LEVEL)
    stale_df = docs_df.selectExpr("*", "'stale' AS ids", "'stale' AS n_tokens")
    expected_counts = [
        (
            doc_id,
            text,
            *corpus.CONFLICTING_COLUMNS,
            "stale",
            len((text or "").split()),
            len(text or ""),
        )
        for doc_id, text in rows
    ]
    assert_same_rows(with_token_counts(stale_df, path), expected_counts)
    expected_decoded = [
        (doc_id, *corpus.CONFLICTING_COLUMNS, "stale", text or "")
        for doc_id, text in rows
    ]
    assert_same_rows(bpe.decode(bpe.encode(stale_df, path), path), expected_decoded)
