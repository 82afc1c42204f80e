"""Logistic regression on sets of hashed features, for a sample of bounded size."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# G-test critical value for a significance level of about 1e-4.
_MIN_G_STATISTIC = 15.0
_NEWTON_STEPS = 25
_ROWS_PER_BLOCK = 500

FeatureSets = pa.ListArray | pa.ChunkedArray


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def prior_logit(labels: np.ndarray) -> float:
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def _compute_hessian(inputs: np.ndarray, probs: np.ndarray) -> np.ndarray:
    std_devs = np.sqrt(probs * (1 - probs))[:, None]
    blocks = (
        slice(start, start + _ROWS_PER_BLOCK)
        for start in range(0, len(inputs), _ROWS_PER_BLOCK)
    )
    return sum(
        scaled.T @ scaled
        for scaled in (inputs[rows] * std_devs[rows] for rows in blocks)
    )


def fit_logistic(
    inputs: np.ndarray, labels: np.ndarray, prior_mean: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression with a unit-variance Gaussian prior around `prior_mean`.

    Return the weights with the intercept last, or `prior_mean` if the input is empty.
    """
    inputs = np.column_stack([inputs, np.ones(len(inputs), inputs.dtype)])

    def compute_loss(weights: np.ndarray) -> float:
        logits = (inputs @ weights.astype(inputs.dtype)).astype(float)
        return (
            np.logaddexp(0, logits).sum()
            - labels @ logits
            + ((weights - prior_mean) ** 2).sum() / 2
        )

    weights = prior_mean.astype(float)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(inputs @ weights.astype(inputs.dtype))
        gradient = (
            inputs.T @ (probs - labels).astype(inputs.dtype) + weights - prior_mean
        )
        step = np.linalg.solve(
            _compute_hessian(inputs, probs) + np.eye(len(weights)), gradient
        )
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss and gradient @ step > 1e-3:
            step /= 2
        weights = weights - step
        if gradient @ step < 1e-2:
            break
    return weights


def _select_features(
    feature_sets: FeatureSets, labels: np.ndarray, max_features: int
) -> np.ndarray:
    """Select the features most strongly associated with the label, using the G-test."""
    counts = np.zeros(
        (2, (pc.max(pc.list_flatten(feature_sets)).as_py() or 0) + 1),
        np.min_scalar_type(len(labels)),
    )
    for feature_set, label in zip(feature_sets, labels.astype(int), strict=True):
        counts[label, feature_set.values.to_numpy()] += 1
    features = np.flatnonzero(counts[0] + counts[1] > 1)
    present = counts[:, features]
    observed = np.array(
        [present, np.bincount(labels.astype(int), minlength=2)[:, None] - present],
        np.float32,
    )
    expected = (
        observed.sum(axis=0) * observed.sum(axis=1, keepdims=True) / max(len(labels), 1)
    )
    g_statistics = 2 * (
        observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-9))
    ).sum(axis=(0, 1))
    top_indices = np.argsort(-g_statistics, kind="stable")[:max_features]
    return features[top_indices[g_statistics[top_indices] >= _MIN_G_STATISTIC]].astype(
        np.int32
    )


def _find_feature_occurrences(
    feature_sets: FeatureSets, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and the index into `features` for each occurrence of a selected feature."""
    flattened = pc.list_flatten(feature_sets)
    positions = np.flatnonzero(
        pc.is_in(flattened, pa.array(features)).to_numpy(zero_copy_only=False)
    )
    rows = np.searchsorted(
        np.cumsum(pc.list_value_length(feature_sets).to_numpy()),
        positions,
        side="right",
    )
    return rows, pc.index_in(flattened.take(positions), pa.array(features)).to_numpy()


@dataclass(frozen=True)
class SetClassifier:
    features: np.ndarray
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, feature_sets: FeatureSets, labels: np.ndarray, max_features: int
    ) -> "SetClassifier":
        features = _select_features(feature_sets, labels, max_features)
        inputs = np.zeros((len(feature_sets), len(features)), np.float32)
        for start in range(0, len(feature_sets), _ROWS_PER_BLOCK):
            inputs[start:][
                _find_feature_occurrences(
                    feature_sets[start : start + _ROWS_PER_BLOCK], features
                )
            ] = 1
        weights = fit_logistic(
            inputs, labels, np.append(np.zeros(len(features)), prior_logit(labels))
        )
        return cls(features, weights[:-1], weights[-1])

    def logits(self, feature_sets: FeatureSets) -> np.ndarray:
        rows, feature_indices = _find_feature_occurrences(feature_sets, self.features)
        return (
            np.bincount(rows, self.weights[feature_indices], len(feature_sets))
            + self.intercept
        )

    def calibrated(
        self, feature_sets: FeatureSets, labels: np.ndarray
    ) -> "SetClassifier":
        """Return a classifier calibrated with Platt scaling. The examples must be held out from training."""
        slope, shift = fit_logistic(
            self.logits(feature_sets)[:, None], labels, np.array([1.0, 0.0])
        )
        return SetClassifier(
            self.features, slope * self.weights, slope * self.intercept + shift
        )
