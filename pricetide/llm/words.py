"""Split batches of texts into words stored as flat arrays. Words are delimited by ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from pricetide.llm.arrays import (
    combine_hashes,
    list_sums,
    lengths_to_offsets,
    concat_ranges,
    get_string_buffers,
)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    as_bytes = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, as_bytes), np.uint64, len(strings))


def affix_hashes(strings: pa.Array, size: int, at_end: bool) -> np.ndarray:
    """Hash the first `size` bytes of each string, or the last `size` bytes if `at_end` is set."""
    data, offsets = get_string_buffers(strings)
    data, lengths = np.pad(data, (0, size)), np.minimum(np.diff(offsets), size)
    starts = offsets[1:] - lengths if at_end else offsets[:-1]
    packed = sum(
        (data[starts + i] * (i < lengths)).astype(np.uint64) << 8 * i
        for i in range(size)
    )
    return combine_hashes(packed, np.uint64(1 + at_end))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return the hash of every full sliding window of `size` elements."""
    covered = 1
    while covered < size:
        step = min(covered, size - covered)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        covered += step
    return hashes


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch. Text `i` consists of `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> "Words":
        """Split the texts into words, optionally lowercasing ASCII letters. Null texts have no words."""
        texts = texts.fill_null("")
        parts = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
        flat = parts.flatten()
        # Leading or trailing whitespace produces an empty part.
        is_word = pc.binary_length(flat).to_numpy() > 0
        counts = list_sums(
            is_word, lengths_to_offsets(pc.list_value_length(parts).to_numpy())
        )
        encoded = (flat if is_word.all() else flat.filter(is_word)).dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), lengths_to_offsets(counts)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word, in text order."""
        return hash_strings(self.vocabulary)[self.codes]

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions of all `size`-word windows within each text, and the window count per text."""
        windows_per_text = np.maximum(self.counts - size + 1, 0)
        return concat_ranges(self.offsets[:-1], windows_per_text), windows_per_text
