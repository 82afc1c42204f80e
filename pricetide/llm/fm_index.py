"""A compressed FM-index over one shard's word sequences, with search vectorised across query sequences.

It stores the Burrows-Wheeler transform in an entropy-shaped wavelet tree, plus the longest common prefix (LCP) array,
but neither the text nor the suffix array. Matching statistics follow Ohlebusch, Gog and Kügel, "Computing
Matching Statistics and Maximal Exact Matches on Compressed Full-Text Indexes" (2010).
"""

import numpy as np

from pricetide.llm.arrays import lengths_to_offsets

_FAN_OUT = 16


class _RankBitVector:
    """A packed bit vector with rank queries, which count the set bits before a position."""

    def __init__(self, bits: np.ndarray) -> None:
        self.words = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view(np.uint64)
        self.before = lengths_to_offsets(np.bitwise_count(self.words)).astype(np.int32)
        self.zeros = len(bits) - int(self.before[-1])

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_index = positions >> 6
        mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
        return self.before.take(word_index) + np.bitwise_count(
            self.words.take(word_index) & mask
        )


class WaveletTree:
    """A wavelet tree for symbol rank queries. A symbol with relative frequency p takes ceil(-log2 p) bits and steps.

    Nodes at the same depth share a bit vector, left children first and leaves last, so no pointers are needed
    (Claude, Navarro and Ordóñez, "The Wavelet Matrix", 2015).
    """

    def __init__(self, symbols: np.ndarray, counts: np.ndarray) -> None:
        weights = np.maximum(counts, 1)
        self._depths = np.maximum(np.ceil(np.log2(weights.sum() / weights)), 1).astype(
            np.int8
        )
        self._paths = np.zeros(len(counts), np.int64)
        self._levels = []
        free_paths = np.zeros(1, np.int64)
        for depth in range(self._depths.max()):
            free_paths = np.concatenate([free_paths, free_paths | 1 << depth])
            leaves = np.flatnonzero(self._depths == depth + 1)
            free_paths, self._paths[leaves] = np.split(
                free_paths, [len(free_paths) - len(leaves)]
            )
        paths = self._paths[symbols]
        for depth in range(self._depths.max()):
            goes_right = paths & 1 << depth != 0
            self._levels.append(_RankBitVector(goes_right))
            n_remaining = counts[self._depths > depth + 1].sum()
            paths = np.concatenate(
                [paths.compress(~goes_right), paths.compress(goes_right)]
            )[:n_remaining]
        self._leaf_starts = self._descend(
            np.arange(len(counts)), np.zeros((1, len(counts)), np.int64)
        )[0]

    @property
    def bits(self) -> int:
        return sum(64 * len(level.words) for level in self._levels)

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        # Sort by descending depth so that the active symbols always form a prefix.
        order = np.argsort(-self._depths[symbols], kind="stable")
        paths = self._paths[symbols[order]]
        positions = positions.take(order, axis=1)
        active_counts = (
            len(symbols) - np.cumsum(np.bincount(self._depths[symbols]))[:-1]
        )
        for depth, (level, n_active) in enumerate(
            zip(self._levels, active_counts, strict=False)
        ):
            ones = level.ones_before(positions[:, :n_active])
            zeros = positions[:, :n_active] - ones
            positions[:, :n_active] = zeros + (paths[:n_active] >> depth & 1) * (
                level.zeros + ones - zeros
            )
        result = np.empty_like(positions)
        result[:, order] = positions
        return result

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of `symbols[j]` before each position in column `j` of `positions`."""
        return self._descend(symbols, positions) - self._leaf_starts[symbols]


class _RangeMinTree:
    """A range-minimum tree for finding the next value below a bound. The last value must be below every bound."""

    def __init__(self, values: np.ndarray) -> None:
        self._blocks = np.pad(values, (0, -len(values) % _FAN_OUT)).reshape(
            -1, _FAN_OUT
        )
        self._above = (
            _RangeMinTree(self._blocks.min(axis=1)) if len(self._blocks) > 1 else None
        )

    def next_below(self, positions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        block, offset = np.divmod(positions, _FAN_OUT)
        is_below = (self._blocks[block] < bounds[:, None]) & (
            np.arange(_FAN_OUT) >= offset[:, None]
        )
        if (not_found := ~is_below.any(axis=1)).any():
            block[not_found] = self._above.next_below(
                block[not_found] + 1, bounds[not_found]
            )
            is_below[not_found] = (
                self._blocks[block[not_found]] < bounds[not_found, None]
            )
        return block * _FAN_OUT + is_below.argmax(axis=1)


def _sort_suffixes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix and LCP arrays by prefix doubling. Symbol 0 is a sentinel that matches nothing, even itself."""
    is_sentinel = text == 0
    rank = np.where(
        is_sentinel, np.cumsum(is_sentinel), text + is_sentinel.sum()
    ).astype(np.int32)
    ranks = []
    while True:
        keys = rank.astype(np.int64) << 32 | np.roll(rank, -(1 << len(ranks)))
        ranks.append(rank)
        suffix_array = np.argsort(keys)
        is_new_key = np.diff(keys[suffix_array]) != 0
        if is_new_key.all():
            break
        rank = np.empty_like(rank)
        rank[suffix_array] = lengths_to_offsets(is_new_key)

    lcp = np.zeros(len(text) - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]) * (
            1 << level
        )
    return suffix_array, lcp


class FMIndex:
    """An FM-index of the sequences `codes[offsets[i]:offsets[i + 1]]`, with codes in `range(alphabet_size)`."""

    def __init__(
        self, codes: np.ndarray, offsets: np.ndarray, alphabet_size: int
    ) -> None:
        text = np.insert(codes + 1, offsets[1:], 0)
        suffix_array, lcp = _sort_suffixes(text)
        counts = np.bincount(text, minlength=alphabet_size + 1)
        self._rows = len(text)
        self._first_rows = lengths_to_offsets(counts)
        self._transform = WaveletTree(text[suffix_array - 1], counts)
        self._common = np.pad(lcp, 1).astype(np.min_scalar_type(lcp.max(initial=0)))
        self._forwards, self._backwards = _RangeMinTree(self._common), _RangeMinTree(
            self._common[::-1]
        )

    def _shortened(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the parent LCP intervals and lengths, giving each match's longest prefix that occurs more often."""
        lengths = self._common[intervals].max(axis=0)
        parents = np.tile([[0], [self._rows]], len(lengths))
        non_empty = lengths > 0
        parents[0, non_empty] = self._rows - self._backwards.next_below(
            self._rows - intervals[0, non_empty], lengths[non_empty]
        )
        parents[1, non_empty] = self._forwards.next_below(
            intervals[1, non_empty], lengths[non_empty]
        )
        return parents, lengths

    def matching_statistics(
        self, codes: np.ndarray, offsets: np.ndarray, min_counts: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each word.

        A match for sequence `i` must occur at least `min_counts[i]` times in the index. Each sequence is scanned right
        to left. Backward search prepends a word to the match; if too few occurrences remain, the match is truncated on
        the right and the word is retried.
        """
        statistics = np.zeros(len(codes), np.int64)
        starts, positions = offsets[:-1], offsets[1:] - 1
        intervals = np.tile([[0], [self._rows]], len(positions))
        lengths = np.zeros(len(positions), np.int64)
        while (is_active := positions >= starts).any():
            starts = starts[is_active]
            positions = positions[is_active]
            min_counts = min_counts[is_active]
            lengths = lengths[is_active]
            intervals = intervals.compress(is_active, axis=1)
            symbols = codes[positions] + 1
            extended = self._first_rows[symbols] + self._transform.rank(
                symbols, intervals
            )
            is_match = extended[1] - extended[0] >= min_counts
            needs_retry = ~is_match & (lengths > 0)
            intervals = np.where(is_match, extended, intervals)
            lengths = lengths + is_match
            intervals[:, needs_retry], lengths[needs_retry] = self._shortened(
                intervals[:, needs_retry]
            )
            statistics[positions] = lengths
            positions = positions - ~needs_retry
        return statistics
