"""Hashed feature sets for two views of a document: its text content and its page attributes.

The text view contains words, prefixes and suffixes. The page view contains no words, only metadata columns such as the
source, and layout metrics such as the uppercase ratio.
"""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from pricetide.llm.arrays import (
    combine_hashes,
    list_array,
    list_sums,
    lengths_to_parent_indices,
    concat_ranges,
    get_string_buffers,
)
from pricetide.llm.words import Words, affix_hashes, hash_strings

VIEWS = ("text", "page")
FEATURE_BITS = 22

_PREFIX_BYTES, _SUFFIX_BYTES = 4, 2
_SYMBOLS = "".join(sorted(set(string.punctuation) - set(".,'-")))
_SHARE_LEVELS = 12


def metadata_hashes(docs: DataFrame, column_names: Sequence[str]) -> Column:
    """Hash each listed column present in `docs`. Numbers are binned on a log2 scale, and null is its own category."""

    def bin_if_numeric(name: str) -> Column:
        is_numeric = isinstance(docs.schema[name].dataType, NumericType)
        return (
            F.floor(F.log2(F.abs(docs[name].cast("double")) + 1))
            if is_numeric
            else docs[name]
        )

    hashes = (
        F.xxhash64(F.lit(name), bin_if_numeric(name))
        for name in column_names
        if name in docs.columns
    )
    return F.array(*hashes).cast("array<long>")


def _sorted_unique(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return keys[np.diff(keys, prepend=-1) != 0]


def _build_feature_sets(
    row_ids: np.ndarray, hashes: np.ndarray, n_rows: int
) -> pa.ListArray:
    keys = _sorted_unique(
        row_ids << FEATURE_BITS | (hashes >> 64 - FEATURE_BITS).view(np.int64)
    )
    offsets = np.searchsorted(keys, np.arange(n_rows + 1) << FEATURE_BITS)
    return list_array((keys & 2**FEATURE_BITS - 1).astype(np.int32), offsets)


def _bin_layout_metrics(
    texts: pa.Array, words: Words, n_distinct: np.ndarray
) -> list[np.ndarray]:
    """Compute the layout metrics of each text, discretized into about a dozen bins per metric."""
    data, offsets = get_string_buffers(words.vocabulary)

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return list_sums(word_values.astype(np.int32)[words.codes], words.offsets)

    def count_chars(characters: str) -> np.ndarray:
        return sum_per_text(
            list_sums(np.isin(np.arange(256), list(characters.encode()))[data], offsets)
        )

    n_words = np.maximum(words.counts, 1)
    n_bytes = np.maximum(sum_per_text(np.diff(offsets)), 1)
    n_lines = pc.count_substring(texts, "\n").fill_null(0).to_numpy() + 1
    ratios = [
        count_chars(chars) / n_bytes
        for chars in (_SYMBOLS, string.ascii_uppercase, string.digits, ".?!")
    ]
    repeats_previous = np.diff(words.codes, prepend=-1) == 0
    repeats_previous[words.offsets[:-1][words.counts > 0]] = False
    ratios += [
        n_distinct / n_words,
        list_sums(repeats_previous, words.offsets) / n_words,
    ]
    log_sizes = [
        np.log2(n_words),
        np.log2(n_words / n_lines + 1),
        4 * np.log2(n_bytes / n_words),
    ]
    return [
        scaled.astype(np.int64)
        for scaled in (
            *(_SHARE_LEVELS * np.sqrt(ratio) for ratio in ratios),
            *log_sizes,
        )
    ]


def extract_view_features(
    texts: pa.Array, metadata: pa.ListArray
) -> dict[str, pa.ListArray]:
    """Return the sorted feature indices of each full document, keyed by view."""
    words = Words.of(texts)
    row_word_pairs = _sorted_unique(
        lengths_to_parent_indices(words.counts) << 32 | words.codes
    )
    row_ids = row_word_pairs >> 32
    codes = row_word_pairs & 2**32 - 1
    normalised_words = pc.ascii_trim(
        pc.ascii_lower(words.vocabulary), string.punctuation
    )
    hashes = (
        hash_strings(normalised_words),
        affix_hashes(normalised_words, _PREFIX_BYTES, at_end=False),
        affix_hashes(words.vocabulary, _SUFFIX_BYTES, at_end=True),
    )
    text_view = _build_feature_sets(
        np.tile(row_ids, len(hashes)),
        np.concatenate([h[codes] for h in hashes]),
        len(texts),
    )

    page_row_ids = [
        lengths_to_parent_indices(pc.list_value_length(metadata).to_numpy())
    ]
    page_hashes = [metadata.flatten().to_numpy().view(np.uint64)]
    # Thermometer encoding: a metric sets one feature per bin up to its value, so similar values share most features.
    for metric_id, bins in enumerate(
        _bin_layout_metrics(texts, words, np.bincount(row_ids, minlength=len(texts)))
    ):
        page_row_ids.append(lengths_to_parent_indices(bins))
        page_hashes.append(
            combine_hashes(
                concat_ranges(np.ones_like(bins), bins).view(np.uint64),
                np.uint64(metric_id),
            )
        )
    return {
        "text": text_view,
        "page": _build_feature_sets(
            np.concatenate(page_row_ids), np.concatenate(page_hashes), len(texts)
        ),
    }
