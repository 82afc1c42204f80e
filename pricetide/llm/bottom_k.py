"""Bottom-k MinHash sketches: the k smallest values of a single hash function over a text's set of word shingles."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from pricetide.llm.columns import let
from pricetide.llm.words import Words, window_hashes


@dataclass(frozen=True)
class SimilaritySettings:
    """Two texts are near-duplicates if `100 * intersection >= percent * union` for their shingle sets.

    `miss_chance` bounds the sketches' false-negative probability at the threshold, which drops quickly above it.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 64
    miss_chance: float = 1e-6

    @property
    def least_agreement(self) -> int:
        """The minimum overlap in the union sketch of two near-duplicates, except with probability `miss_chance`."""
        k, p = self.sketch_size, self.percent / 100
        cdf = accumulate(
            comb(k, overlap) * p**overlap * (1 - p) ** (k - overlap)
            for overlap in range(k + 1)
        )
        return max(1, sum(probability <= self.miss_chance for probability in cdf))

    def agreement_needed(self, sample_size: Column) -> Column:
        """Return the required number of shared hashes. A sketch smaller than k holds its whole set, so it is exact."""
        return F.least(
            F.ceil(sample_size * self.percent / 100), F.lit(self.least_agreement)
        ).cast("int")

    def estimate_allows(self, left: Column, right: Column) -> Column:
        """Check whether the Jaccard estimate from the union sketch makes the pair a near-duplicate candidate."""

        def has_min_overlap(union_sketch: Column) -> Column:
            shared_hashes = F.array_intersect(
                union_sketch, F.array_intersect(left, right)
            )
            return F.size(shared_hashes) >= self.agreement_needed(F.size(union_sketch))

        return let(
            F.slice(F.sort_array(F.array_union(left, right)), 1, self.sketch_size),
            has_min_overlap,
        )

    def is_enough(self, intersection_size, left_size, right_size):
        """Check whether the Jaccard similarity meets the threshold. Accepts numbers or columns."""
        return 100 * intersection_size >= self.percent * (
            left_size + right_size - intersection_size
        )


def shingle_hashes(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Yield the distinct hashes of each text's `shingle_set` in ascending order."""
    words = Words.of(texts, lower=True)
    hashes = words.hashes()
    windows = window_hashes(hashes, size)
    for start, count in zip(
        words.offsets.tolist(), words.counts.tolist(), strict=False
    ):
        doc_hashes = (
            windows[start:][: count - size + 1]
            if count >= size
            else window_hashes(hashes[start:][:count], count)
        )
        sorted_hashes = np.sort(doc_hashes.view(np.int64))
        yield np.concatenate(
            [
                sorted_hashes[:1],
                sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
            ]
        )


def set_fingerprint(hashes: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(hashes.tobytes())


def shingle_set(text: bytes, size: int) -> set[tuple[bytes, ...]]:
    """Return the ASCII-lowercased `size`-word shingles. A shorter text has one shingle, or none if it has no words."""
    words = text.lower().split()
    return set(zip(*(words[i:] for i in range(min(size, len(words)))), strict=False))
