"""A hashed maximum-entropy model of the next slot, with a class-factored softmax (Goodman 2001; Mikolov 2011).

There are `width` classes of `width` slots each, and P(slot) = P(class) * P(slot | class). Each context feature hashes
to one weight row for the class softmax and, combined with the class, to one row for the within-class softmax. Each
token therefore accesses only a few rows of `width` weights, regardless of table size.
"""

from dataclasses import dataclass

import numpy as np

from pricetide.llm.arrays import lengths_to_parent_indices, concat_ranges

_STEP_TOKENS = 4096
_SHARING_TOKENS = 32
_WARM_UP_EXAMPLES = 100
# Multiplicative hashing constant: an odd 32-bit integer close to 2^32 divided by the golden ratio.
_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class ModelShape:
    """Model dimensions and context features.

    Each feature is a tuple of lookback distances: (1,) is a bigram, (1, 2) a trigram and (2,) a skip bigram.
    """

    width: int = 32
    features: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,))
    row_bits: int = 13

    def __post_init__(self) -> None:
        if (self.slots + 1) ** (len(self.distances) + 1) >= 2**63:
            raise ValueError("The features read too many earlier words for this width.")

    @property
    def distances(self) -> list[int]:
        return sorted({lag for feature in self.features for lag in feature})

    @property
    def slots(self) -> int:
        return self.width**2

    @property
    def rows(self) -> int:
        return 2 * len(self.features) << self.row_bits


class MaxEntModel:
    """A next-slot model whose weights are added to the log of each slot's `mass`, so zero weights predict the prior.

    Each token is packed into one mixed-radix integer whose digits are the preceding slots used by the features, its
    class and its index within the class. Each softmax predicts one digit (the *target*) from the preceding digits
    (the *context*).
    """

    def __init__(
        self, shape: ModelShape, mass: np.ndarray, weights: np.ndarray
    ) -> None:
        self.shape, self.weights = shape, weights.copy()
        self.examples = np.zeros(shape.rows, np.int64)
        mass_by_class = mass.reshape(shape.width, shape.width)
        self._class_bias = np.log(mass_by_class.sum(axis=1) / mass.sum()).astype(
            np.float32
        )
        self._slot_bias = np.log(
            mass_by_class / mass_by_class.sum(axis=1, keepdims=True)
        ).astype(np.float32)

    def _numbers(self, slots: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Pack each token and its context into an integer, using a padding slot before the start of a text."""
        positions = concat_ranges(np.zeros_like(lengths), lengths)
        packed = np.zeros(len(slots), np.int64)
        for lag in reversed(self.shape.distances):
            packed = packed * (self.shape.slots + 1) + np.where(
                positions >= lag, np.roll(slots, lag), self.shape.slots
            )
        return packed * self.shape.slots + slots

    def _rows(self, contexts: np.ndarray, within_class: bool) -> np.ndarray:
        """Return the weight row index for each feature and context."""
        shape, slots_by_lag, rows = self.shape, {}, []
        history, classes = (
            _fast_divmod(contexts, shape.width)
            if within_class
            else (contexts, np.zeros(1, np.int64))
        )
        for lag in shape.distances:
            history, slots_by_lag[lag] = _fast_divmod(history, shape.slots + 1)
        for feature_index, feature in enumerate(shape.features):
            hashed = np.uint32(1)
            for digit in (classes, *map(slots_by_lag.get, feature)):
                hashed = (
                    (hashed ^ hashed >> 15) + digit.astype(np.uint32)
                ) * _MULTIPLIER
            rows.append(
                (hashed >> 32 - shape.row_bits)
                + (2 * feature_index + within_class << shape.row_bits)
            )
        return np.array(rows, np.int64)

    def _unscaled_chances(
        self, contexts: np.ndarray, rows: np.ndarray, within_class: bool
    ) -> np.ndarray:
        logits = self.weights.take(rows[0], axis=0)
        for feature_rows in rows[1:]:
            logits += self.weights.take(feature_rows, axis=0)
        logits += (
            self._slot_bias.take(contexts % self.shape.width, axis=0)
            if within_class
            else self._class_bias
        )
        return np.exp(logits, out=logits)

    def log_probabilities(self, slots: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each slot's natural log probability given its context. `lengths` is the token count per text."""
        packed = self._numbers(slots, lengths)
        log_probs = np.zeros(len(slots))
        for start in range(0, len(slots), _STEP_TOKENS):
            contexts = packed[start : start + _STEP_TOKENS]
            for within_class in (True, False):
                contexts, targets = _fast_divmod(contexts, self.shape.width)
                scores = self._unscaled_chances(
                    contexts, self._rows(contexts, within_class), within_class
                )
                target_scores = scores.take(
                    np.arange(len(targets)) * self.shape.width + targets
                )
                log_probs[start : start + _STEP_TOKENS] += np.log(
                    target_scores / np.einsum("ij->i", scores)
                )
        return log_probs

    def learn(self, slots: np.ndarray, lengths: np.ndarray) -> None:
        """Run one pass of mini-batch gradient ascent on the log-likelihood of all tokens.

        Tokens with the same context have the same softmax, so it is computed once per group of up to `_SHARING_TOKENS`.
        """
        contexts = np.sort(self._numbers(slots, lengths))
        n_steps = -(-len(slots) // _STEP_TOKENS)
        for within_class in (True, False):
            contexts, targets = _fast_divmod(contexts, self.shape.width)
            is_group_start = np.diff(contexts, prepend=-1) != 0
            is_group_start[::_SHARING_TOKENS] = True
            bounds = np.flatnonzero(np.append(is_group_start, True))
            for groups in np.array_split(
                np.random.default_rng(0).permutation(len(bounds) - 1), n_steps
            ):
                starts = bounds[groups]
                sizes = bounds[groups + 1] - bounds[groups]
                rows = self._rows(contexts[starts], within_class)
                gradients = self._unscaled_chances(contexts[starts], rows, within_class)
                gradients *= (-sizes / np.einsum("ij->i", gradients)).astype(
                    np.float32
                )[:, None]
                indices = (
                    lengths_to_parent_indices(sizes) * self.shape.width
                    + targets[concat_ranges(starts, sizes)]
                )
                np.add.at(gradients.ravel(), indices, np.float32(1))
                for feature_rows in rows:
                    self._step(feature_rows, gradients, sizes)

    def _step(
        self, rows: np.ndarray, gradients: np.ndarray, group_sizes: np.ndarray
    ) -> None:
        """Apply the summed gradients to one feature's weight rows. `group_sizes` is the token count per gradient."""
        local_rows = rows & (1 << self.shape.row_bits) - 1
        order = np.argsort(
            local_rows.astype(np.min_scalar_type(local_rows.max())), kind="stable"
        )
        rows = rows.take(order)
        segment_ends = np.flatnonzero(np.append(rows[1:] != rows[:-1], True))
        unique_rows = rows.take(segment_ends)
        counts = _segment_sums(group_sizes.take(order), segment_ends)
        # View as complex numbers so the cumulative sum processes two columns at a time.
        update = _segment_sums(
            gradients.take(order, axis=0).view(np.complex64), segment_ends
        ).view(np.float32)
        self.examples[unique_rows] += counts
        # A row's learning rate decays with its example count, and a batch can't move it further than one example could.
        update /= (
            np.sqrt(self.examples.take(unique_rows) + _WARM_UP_EXAMPLES) + counts
        ).astype(np.float32)[:, None]
        update += self.weights.take(unique_rows, axis=0)
        self.weights[unique_rows] = update


def _fast_divmod(values: np.ndarray, divisor: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the quotient and remainder, several times faster than `divmod`."""
    quotient = values // divisor
    return quotient, values - quotient * divisor


def _segment_sums(values: np.ndarray, segment_ends: np.ndarray) -> np.ndarray:
    """Sum the consecutive segments ending at `segment_ends` (inclusive). Overwrites `values`."""
    sums = np.cumsum(values, axis=0, out=values).take(segment_ends, axis=0)
    sums[1:] -= sums[:-1].copy()
    return sums
