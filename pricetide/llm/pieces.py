"""Split texts at guaranteed token boundaries, so that each distinct piece is tokenized only once.

It is safe to split before a single ASCII whitespace character between two non-whitespace characters: byte-level,
word-level and SentencePiece tokenizers all start a new word there, regardless of context. Byte-level and word-level
tokenizers also start one at a period or comma that follows a letter.
"""

import os
from collections.abc import Callable, Collection, Iterable, Sequence
from typing import Generic, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa

from pricetide.llm.arrays import binary_array, get_string_buffers

Result = TypeVar("Result")

# One representative character for each two-byte UTF-8 prefix of non-ASCII whitespace.
_UNICODE_SPACES = "\u0085\u00a0\u1680\u2000\u205f\u3000"
# SentencePiece treats this character as a space.
_SPACE_MARK = "\u2581"
_PUNCTUATION = ".,"
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path to a vocabulary file. `directory` defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


class Pieces(NamedTuple):
    """Dictionary-encoded text pieces.

    Text `i` is the concatenation of `distinct[code]` for the codes in `codes[offsets[i]:offsets[i + 1]]`.
    """

    distinct: list[bytes]
    codes: np.ndarray
    offsets: np.ndarray


def _find_inner_positions(data: np.ndarray, characters: str) -> np.ndarray:
    return (
        np.flatnonzero(
            np.logical_or.reduce(
                [data[1:-2] == ord(character) for character in characters]
            )
        )
        + 1
    )


def split_into_pieces(
    texts: pa.Array, special_tokens: Collection[str] = (), spaces_only: bool = False
) -> Pieces:
    """Split texts at every safe boundary. Null and empty texts produce no pieces.

    Special tokens are matched before words, so never split inside one or at whitespace that could precede one.
    """
    data, text_offsets = get_string_buffers(texts)
    pos = _find_inner_positions(data, " " if spaces_only else " \n")
    before = data[pos - 1]
    after = data[pos + 1]
    next_two = data[pos + 1].astype(np.uint16) << 8 | data[pos + 2]
    is_unsafe = np.zeros(2**16, bool)
    is_unsafe[
        [
            int.from_bytes(text.encode()[:2])
            for text in (*_UNICODE_SPACES, *special_tokens)
        ]
    ] = True
    is_safe = (
        (before > ord(" "))
        & (before != _SPACE_MARK.encode()[-1])
        & (after > ord(" "))
        & ~is_unsafe[next_two]
    )

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[pos[is_safe]] = is_boundary[text_offsets] = True
    if punctuation := (
        "" if spaces_only else "".join(set(_PUNCTUATION).difference(*special_tokens))
    ):
        pos = _find_inner_positions(data, punctuation)
        is_boundary[pos[_IS_LETTER[data[pos - 1]]]] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = binary_array(data, boundaries).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    return Pieces(
        distinct, encoded.indices.to_numpy(), np.searchsorted(boundaries, text_offsets)
    )


class PieceCache(Generic[Result]):
    """Cache a batch function's results for short pieces. The cache is cleared once it exceeds its capacity."""

    _LONGEST_PIECE = 64

    def __init__(
        self,
        compute: Callable[[list[bytes]], Iterable[Result]],
        capacity: int = 500_000,
    ) -> None:
        self._compute, self._capacity = compute, capacity
        self._known: dict[bytes, Result] = {}

    def results(self, pieces: Sequence[bytes]) -> list[Result]:
        if len(self._known) > self._capacity:
            self._known.clear()
        results = list(map(self._known.get, pieces))
        miss_indices = [i for i, result in enumerate(results) if result is None]
        uncached_pieces = [pieces[i] for i in miss_indices]
        for i, piece, result in zip(
            miss_indices, uncached_pieces, self._compute(uncached_pieces), strict=True
        ):
            results[i] = result
            if len(piece) <= self._LONGEST_PIECE:
                self._known[piece] = result
        return results
