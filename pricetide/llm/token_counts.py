"""Token counting with an Arrow UDF that encodes in batches and returns only the counts to Spark.

Texts of any length are split at safe boundaries. The distinct pieces are tokenized in batches of equal byte size, so
memory holds only the tokens of one batch, or of one oversized piece that has no safe boundary.
"""

import json
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pricetide.llm.arrays import BATCH_BYTES, list_sums, chunk_by_size
from pricetide.llm.pieces import PieceCache, Pieces, split_into_pieces

_BYTES_PER_CALL = 32 * 1024
# Synthetic text covering every boundary type. If splitting changes its token count, the tokenizer is unsafe to split for.
_PROBE_TEXT = "It's 12 o'clock,  New York!\nNext line.\n\n  été 中文 (x) a b c\t-\n"

SplitFn = Callable[[pa.Array], Pieces]
CountFn = Callable[[list[str]], list[int]]


def _load_tokenizers(model: bytes) -> tuple[SplitFn, CountFn, int]:
    tokenizer = Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    special_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]

    def count_tokens(texts: list[str]) -> list[int]:
        return list(
            map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )

    return (
        lambda texts: split_into_pieces(texts, special_tokens),
        count_tokens,
        count_tokens([_PROBE_TEXT])[0],
    )


def _load_sentencepiece(model: bytes) -> tuple[SplitFn, CountFn, int]:
    """Load a SentencePiece model. The library prepends a space to each input, replacing the space at each split."""
    processor = SentencePieceProcessor(model_proto=model)

    def split_texts(texts: pa.Array) -> Pieces:
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        return split_into_pieces(prefixed, spaces_only=True)

    def count_tokens(texts: list[str]) -> list[int]:
        return list(
            map(len, processor.encode([text[1:] for text in texts], num_threads=1))
        )

    return split_texts, count_tokens, len(processor.encode(_PROBE_TEXT))


class TokenCounter:
    """A per-task tokenizer that caches token counts by piece."""

    def __init__(self, model: bytes, is_json: bool) -> None:
        self._cut, self._count, probe_tokens = (
            _load_tokenizers if is_json else _load_sentencepiece
        )(model)
        self._lengths = PieceCache(self._piece_lengths)
        if self.count(pa.array([_PROBE_TEXT]))[0] != probe_tokens:
            raise ValueError(
                "This tokenizer has tokens that span white space, so texts can't be split for it."
            )

    def _piece_lengths(self, pieces: list[bytes]) -> Iterator[int]:
        for start, stop in chunk_by_size(
            np.fromiter(map(len, pieces), np.int64), _BYTES_PER_CALL
        ):
            yield from self._count(
                [piece.decode(errors="replace") for piece in pieces[start:stop]]
            )

    def count(self, texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> np.ndarray:
        counts = np.zeros(len(texts), np.int64)
        for start, stop in chunk_by_size(
            pc.binary_length(texts).fill_null(0).to_numpy(), batch_bytes
        ):
            pieces = self._cut(texts[start:stop])
            lengths = np.array(self._lengths.results(pieces.distinct), np.int64)
            counts[start:stop] = list_sums(lengths[pieces.codes], pieces.offsets)
        return counts


def with_token_counts(
    docs: DataFrame, tokenizer_path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` (excluding BOS and EOS) for each untruncated `text`, without a shuffle.

    `tokenizer_path` is a `tokenizers` JSON file or a SentencePiece model, and only needs to exist on the driver.
    Special tokens in a text follow the library's default handling. Both counts are 0 for null or empty text. Rows are
    counted independently, including duplicates. Other columns pass through; existing output columns are overwritten.
    """
    model = Path(tokenizer_path).read_bytes()
    is_json = tokenizer_path.endswith(".json")
    if is_json and any(
        len(token["content"].split()) != 1
        for token in json.loads(model)["added_tokens"]
    ):
        raise ValueError(
            "This tokenizer has special strings with white space, so texts can't be split for it."
        )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Spark allocates one core per task, which the library's thread pool would oversubscribe.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        counter = TokenCounter(broadcast_model.value, is_json)
        for texts in batches:
            yield pa.array(counter.count(texts, batch_bytes))

    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.withColumns(
        {"n_bytes": F.octet_length(text).cast("long"), "n_tokens": count_tokens("text")}
    )
