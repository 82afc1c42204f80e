"""A deterministic automaton over tokens that accepts exactly the sequences that byte-pair encoding can produce.

Based on Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024). Construction starts from one
state with a self-loop for every byte. Each merge `u v -> uv` is then applied in rank order:

- wherever `u` can be followed by `v`, a `uv` transition is added to the state where that path ends;
- `u` transitions are redirected to a copy of their target with no `v` transition, because that pair would have merged.

All transitions with the same label share a target, and most transitions exist, so the tables store a target per label
and the forbidden labels per state. A state that forbids `v` also forbids later merges that begin with `v`; labels are
numbered so that these form a contiguous range. Each word matches exactly one path, whose labels are its encoding.
"""

from bisect import bisect_right
from collections.abc import Mapping, Sequence

import numpy as np

from pricetide.llm.arrays import lengths_to_offsets

Tables = Mapping[str, np.ndarray]

_START = 0
_NONE = -1


def _assign_label_ranges(
    merges: Sequence[tuple[int, int, int]], n_tokens: int
) -> tuple[list[int], list[int]]:
    """Return label indices and range ends. A token's range covers it and all merges starting with it, latest first."""
    sizes = [1] * n_tokens
    for left, _, merged in reversed(merges):
        sizes[left] += sizes[merged]
    indices, next_index = [0] * n_tokens, 0
    for token in sorted(set(range(n_tokens)) - {merged for _, _, merged in merges}):
        indices[token], next_index = next_index, next_index + sizes[token]
    remaining = sizes.copy()
    for left, _, merged in merges:
        remaining[left] -= sizes[merged]
        indices[merged] = indices[left] + remaining[left]
    return indices, [index + size for index, size in zip(indices, sizes, strict=True)]


def _add_range(bounds: list[int], start: int, stop: int) -> list[int]:
    """Add a range to an interval set represented as a sorted list of range bounds."""
    first = bisect_right(bounds, start - 1)
    last = bisect_right(bounds, stop)
    return (
        bounds[:first]
        + [start] * (first % 2 == 0)
        + [stop] * (last % 2 == 0)
        + bounds[last:]
    )


def compile_merges(merges: Sequence[tuple[int, int, int]], n_tokens: int) -> Tables:
    """Build the transition tables from `(left, right, merged)` token id triples, given in rank order."""
    pending = {merged for _, _, merged in merges}
    for left, right, merged in merges:
        if left in pending or right in pending or merged not in pending:
            raise ValueError(
                "Each token must come from one merge, which precedes all merges that use it."
            )
        pending.remove(merged)

    indices, range_ends = _assign_label_ranges(merges, n_tokens)
    targets, forbidden = [_START] * n_tokens, [[]]
    for left, right, merged in merges:
        forbidden_after_left = forbidden[targets[left]]
        if (
            _NONE in (targets[left], targets[right])
            or bisect_right(forbidden_after_left, indices[right]) % 2
        ):
            targets[merged] = _NONE
        else:
            targets[merged], targets[left] = targets[right], len(forbidden)
            forbidden.append(
                _add_range(forbidden_after_left, indices[right], range_ends[right])
            )
        range_ends[left] = indices[merged]

    reachable = {_START, *targets}
    rows = [
        bounds if state in reachable else [] for state, bounds in enumerate(forbidden)
    ]
    return {
        "numbers": np.array(indices, np.int32),
        "targets": np.array(targets, np.int32),
        "row_offsets": lengths_to_offsets(np.array([len(row) for row in rows])),
        "lacking": np.fromiter(
            (bound for row in rows for bound in row), np.min_scalar_type(n_tokens)
        ),
    }


class Automaton:
    """Tokenizes words using compiled transition tables. `labels` maps each token id to its bytes."""

    def __init__(self, tables: Tables, labels: Mapping[int, bytes]) -> None:
        self._numbers = tables["numbers"].tolist()
        self._targets = tables["targets"].tolist()
        self._rows = tables["row_offsets"].tolist()
        self._lacking = memoryview(tables["lacking"])
        self._lengths = [
            len(labels.get(token, b"")) for token in range(len(self._targets))
        ]
        # Map every label prefix to its longest-prefix match, and every label to its next shorter match.
        self._longest = {b"": _NONE}
        self._shorter = [_NONE] * len(self._targets)
        for label, token in sorted(
            (label, token)
            for token, label in labels.items()
            if self._targets[token] != _NONE
        ):
            self._shorter[token] = self._longest_in(label[:-1])
            self._longest[label] = token

    def _longest_in(self, prefix: bytes) -> int:
        if prefix not in self._longest:
            self._longest[prefix] = self._longest_in(prefix[:-1])
        return self._longest[prefix]

    def path(self, word: bytes) -> list[int]:
        """Return the token ids on the unique path that matches the word.

        Transitions are tried longest first, with backtracking. Only one path leads to any position in the word, so no
        position is visited twice and the running time is linear in the word's length.
        """
        longest_match = self._longest.get
        shorter_match = self._shorter
        lengths = self._lengths
        indices = self._numbers
        targets = self._targets
        offsets = self._rows
        forbidden = self._lacking
        path, state, pos, size = [], _START, 0, len(word)
        while pos < size:
            for stop in range(pos + 1, size + 1):
                if (candidate := longest_match(word[pos:stop])) is None:
                    break
                token = candidate
            while token == _NONE or (
                bisect_right(
                    forbidden, indices[token], offsets[state], offsets[state + 1]
                )
                & 1
            ):
                if token == _NONE:
                    token = path.pop()
                    pos -= lengths[token]
                    state = targets[path[-1]] if path else _START
                token = shorter_match[token]
            path.append(token)
            state, pos = targets[token], pos + lengths[token]
        return path
