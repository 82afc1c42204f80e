"""Byte-level BPE encoding and decoding of whole texts, using the automaton in `bpe_automaton`.

The merges are compiled once and broadcast; the vocabulary file bounds their size. The `tokenizers` library is used only
for pre-tokenization, so that its Unicode tables define what counts as a letter. Neither operation needs a shuffle.
"""

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)
from tokenizers.pre_tokenizers import ByteLevel

from pricetide.llm.arrays import (
    BATCH_BYTES,
    binary_array,
    split_batches_by_bytes,
    list_array,
    lengths_to_offsets,
    chunk_by_size,
    get_string_buffers,
)
from pricetide.llm.bpe_automaton import Automaton, compile_merges
from pricetide.llm.columns import quoted
from pricetide.llm.pieces import PieceCache, split_into_pieces

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and all others to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTE_MAP = {
    0x100 + i: byte
    for i, byte in enumerate(sorted(set(range(0x100)) - set(_PRINTABLE)))
}
_UNICODE_TO_BYTE = [
    _NON_PRINTABLE_BYTE_MAP.get(code, code)
    for code in range(0x100 + len(_NON_PRINTABLE_BYTE_MAP))
]
_ID_BYTES = 4

Batches = Iterator[pa.RecordBatch]


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1")


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_plain = (
        model["type"] == "BPE"
        and not config["normalizer"]
        and not any(map(model.get, unsupported_options))
    )
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    has_plain_specials = all(
        len(token["content"].split()) == 1
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in config["added_tokens"]
    )
    if not (
        is_plain
        and is_byte_level
        and has_plain_specials
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
    ):
        raise ValueError("Only plain byte-level BPE files are supported.")


@lru_cache(maxsize=2)
def _compile(content: bytes) -> dict:
    """Compile a tokenizer file into transition tables, token bytes and special tokens, as plain data to broadcast."""
    config = json.loads(content)
    _check_supported(config)
    vocab = config["model"]["vocab"]
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    ]
    merges = [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
    token_bytes = [b""] * (max([*vocab.values(), *special_tokens.values()]) + 1)
    for token, token_id in (vocab | special_tokens).items():
        token_bytes[token_id] = (
            token.encode() if token in special_tokens else _token_to_bytes(token)
        )
    label_ids = [
        *map(vocab.get, ByteLevel.alphabet()),
        *(merged for _, _, merged in merges),
    ]
    tables = compile_merges(merges, len(token_bytes))
    return {
        "tables": tables,
        "spellings": token_bytes,
        "on_arcs": label_ids,
        "special": special_tokens,
    }


class _Encoder:
    def __init__(self, compiled: dict) -> None:
        labels = {
            token_id: compiled["spellings"][token_id]
            for token_id in compiled["on_arcs"]
        }
        self._automaton = Automaton(compiled["tables"], labels)
        self._special = compiled["special"]
        self._has_special_words = any(map(str.isalpha, self._special))
        longest_first = sorted(self._special, key=len, reverse=True)
        self._split_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split
        self._split_words = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._packed_ids = PieceCache(lambda pieces: map(self._encode_piece, pieces))

    def _encode_piece(self, piece: bytes) -> bytes:
        text, ids = piece.decode(errors="replace"), []
        if text.removeprefix(" ").isalpha() and not self._has_special_words:
            return array("i", self._automaton.path(piece)).tobytes()
        for part in self._split_special(text):
            if part in self._special:
                ids.append(self._special[part])
            else:
                for word, _ in self._split_words(part):
                    ids += self._automaton.path(_token_to_bytes(word))
        return array("i", ids).tobytes()

    def encode(self, texts: pa.Array) -> pa.Array:
        pieces = split_into_pieces(texts, self._special)
        packed = pa.array(self._packed_ids.results(pieces.distinct), pa.large_binary())
        data, offsets = get_string_buffers(packed.take(pieces.codes))
        return list_array(data.view(np.int32), offsets[pieces.offsets] // _ID_BYTES)


def _decode_ids(ids: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    flat_ids = ids.flatten()
    is_known = pc.and_(
        pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(token_bytes))
    )
    data, offsets = get_string_buffers(
        token_bytes.take(pc.if_else(is_known, flat_ids, None))
    )
    texts = binary_array(
        data,
        offsets[lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())],
    )
    return pa.array(
        [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
    )


def _replace_column(
    df: DataFrame, old: str, new: StructField, convert: Callable[[Batches], Batches]
) -> DataFrame:
    """Replace column `old` with `new` using `convert`, which receives and returns it as each batch's last column."""
    passthrough = [name for name in df.columns if name.lower() not in (old, new.name)]
    # Temporarily rename the passthrough columns, since Arrow functions can't handle names that contain a dot.
    renamed = df.select(*map(quoted, passthrough), old).toDF(
        *(f"_{i}" for i in range(len(passthrough))), old
    )
    converted = renamed.mapInArrow(convert, StructType([*renamed.schema[:-1], new]))
    return converted.toDF(*passthrough, new.name)


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace `text` with token `ids`, matching the `tokenizers` library's output when no special tokens are added.

    Special tokens in the text are encoded as their ids. Null or empty text gives an empty list. Each row is encoded
    independently, including duplicates, and other columns pass through unless they are named `ids`.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(
        _compile(Path(tokenizer_path).read_bytes())
    )

    def encode_batches(batches: Batches) -> Batches:
        encoder = None
        for batch in split_batches_by_bytes(batches):
            encoder = encoder or _Encoder(broadcast.value)
            yield batch.append_column(
                "ids", encoder.encode(batch["text"])
            ).drop_columns("text")

    return _replace_column(
        docs, "text", StructField("ids", ArrayType(IntegerType())), encode_batches
    )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace `ids` with the decoded `text`, including special tokens.

    Null and unknown ids are skipped, and a null or empty list decodes to an empty string. Invalid UTF-8 bytes become
    U+FFFD. Other columns pass through unless they are named `text`.
    """
    broadcast = encoded.sparkSession.sparkContext.broadcast(
        _compile(Path(tokenizer_path).read_bytes())["spellings"]
    )

    def decode_batches(batches: Batches) -> Batches:
        token_bytes = pa.array(broadcast.value, pa.large_binary())
        for batch in batches:
            sizes = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
            for start, stop in chunk_by_size(sizes, BATCH_BYTES // _ID_BYTES):
                chunk = batch.slice(start, stop - start)
                yield chunk.append_column(
                    "text", _decode_ids(chunk["ids"], token_bytes)
                ).drop_columns("ids")

    return _replace_column(
        encoded, "ids", StructField("text", StringType()), decode_batches
    )
