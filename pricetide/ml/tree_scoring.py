"""Vectorized random forest scoring, one batch of rows and one tree at a time.

MLlib runs each row through every tree in turn, and the whole forest is far larger than the CPU cache. A single tree
and a single batch do fit. Tree outputs are summed in MLlib's order, so the predictions match it exactly.

Trees trained on binned features share a few hundred distinct splits. Each split is evaluated once per batch into a
row bitmap, so the top levels of a tree can be traversed 64 rows at a time.
"""

import re
import sys
from collections.abc import Iterator, Sequence
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.ml.trees import gather

_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")
# A row's path through this many levels fits in one byte. Deeper levels have too many nodes for a bitmap each.
_TOP_LEVELS = 8


class _Tree(NamedTuple):
    """A tree as arrays indexed by node. A row goes to `left`, or to `left + 1` if its `feature` exceeds `threshold`."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    prediction: np.ndarray
    depth: int


def _parse_next_tree(preorder: Iterator[tuple[str, str, str]]) -> _Tree:
    """Parse the next tree from a preorder stream of nodes. Leaves point to themselves."""
    nodes = [None]

    def parse_subtree(node_idx: int) -> int:
        feature, threshold, prediction = next(preorder)
        if prediction:
            nodes[node_idx] = (0, np.inf, node_idx, float(prediction))
            return 0
        left = len(nodes)
        nodes[node_idx] = (int(feature), float(threshold), left, 0.0)
        nodes.extend([None, None])
        return 1 + max(parse_subtree(left), parse_subtree(left + 1))

    depth = parse_subtree(0)
    return _Tree(*map(np.array, zip(*nodes, strict=True)), depth)


class _TopLevels(NamedTuple):
    """A tree's top levels, indexed by path. Bit n of a path is set if it branches right at level n.

    `splits` holds each path's split ID per level, and `ends` holds the node where each path ends.
    """

    splits: list[np.ndarray]
    ends: np.ndarray


class _Forest(NamedTuple):
    """Parsed `trees` and their top levels. `splits` holds each distinct (feature, threshold) pair used in `tops`."""

    trees: list[_Tree]
    tops: list[_TopLevels]
    splits: list[tuple[int, float]]


def _build_forest(trees: list[_Tree]) -> _Forest:
    top_levels, split_ids = [], {}
    for tree in trees:
        levels, nodes = [], np.zeros(1, np.intp)
        for _ in range(min(tree.depth, _TOP_LEVELS)):
            splits = zip(
                tree.feature[nodes].tolist(),
                tree.threshold[nodes].tolist(),
                strict=True,
            )
            levels.append(
                np.array(
                    [split_ids.setdefault(split, len(split_ids)) for split in splits]
                )
            )
            left = tree.left[nodes]
            nodes = np.concatenate([left, left + (left != nodes)])
        top_levels.append(_TopLevels(levels, nodes))
    return _Forest(trees, top_levels, list(split_ids))


def _paths(
    top_levels: _TopLevels, split_bitmaps: np.ndarray, num_rows: int
) -> np.ndarray:
    """Compute each row's path through the top levels. `split_bitmaps` marks the rows above each split's threshold."""
    num_levels = len(top_levels.splits)
    num_words = split_bitmaps.shape[1]
    path_bitmaps = np.empty((len(top_levels.ends), num_words), np.uint64)
    branch_bitmaps = np.empty((num_levels, num_words), np.uint64)
    path_bitmaps[0] = ~np.uint64(0)
    for split_ids, branch_bitmap in zip(top_levels.splits, branch_bitmaps, strict=True):
        left = path_bitmaps[: len(split_ids)]
        right = path_bitmaps[len(split_ids) : 2 * len(split_ids)]
        split_bitmaps.take(split_ids, axis=0, out=right, mode="wrap")
        right &= left
        left ^= right
        np.bitwise_or.reduce(right, out=branch_bitmap)
    bits = np.unpackbits(branch_bitmaps.view(np.uint8), axis=1, count=num_rows)
    bits *= 1 << np.arange(num_levels, dtype=np.uint8)[:, None]
    return bits.sum(axis=0, dtype=np.uint8)


def _mean_prediction(forest: _Forest, feature_matrix: np.ndarray) -> np.ndarray:
    """Average the tree predictions for each row. `feature_matrix` has shape (features, rows)."""
    if np.isnan(feature_matrix).any():
        raise ValueError("A forest can't score a row with a missing feature.")
    row_indices = np.arange(feature_matrix.shape[1])
    split_bitmaps = np.zeros(
        (len(forest.splits), ceil(len(row_indices) / 64)), np.uint64
    )
    for bitmap, (feature, threshold) in zip(
        split_bitmaps.view(np.uint8), forest.splits, strict=True
    ):
        bitmap[: ceil(len(row_indices) / 8)] = np.packbits(
            feature_matrix[feature] > threshold
        )
    total = np.zeros(len(row_indices))
    for tree, top_levels in zip(forest.trees, forest.tops, strict=True):
        node_indices = gather(
            top_levels.ends, _paths(top_levels, split_bitmaps, len(row_indices))
        )
        for _ in range(_TOP_LEVELS, tree.depth):
            feature_values = gather(
                feature_matrix,
                gather(tree.feature, node_indices) * len(row_indices) + row_indices,
            )
            node_indices = gather(tree.left, node_indices) + (
                feature_values > gather(tree.threshold, node_indices)
            )
        total += gather(tree.prediction, node_indices)
    return total / len(forest.trees)


class BatchScoredForest(RandomForestRegressionModel):
    """An MLlib forest over continuous features that scores rows in batches. It is saved as a standard MLlib forest.

    It reads the raw feature `columns` directly, so Spark does not need to assemble a vector for every row.
    """

    columns: Sequence[str]

    @classmethod
    def of(
        cls, forest: RandomForestRegressionModel, columns: Sequence[str]
    ) -> "BatchScoredForest":
        """Wrap a copy of `forest`. The copy is needed because each Python wrapper releases its own JVM model."""
        model = forest._copyValues(
            cls(forest._to_java().copy(forest._empty_java_param_map()))
        )
        model.columns = columns
        return model

    def _transform(self, dataset: DataFrame) -> DataFrame:
        preorder = iter(_NODE_PATTERN.findall(self.toDebugString))
        forest = _build_forest(
            [_parse_next_tree(preorder) for _ in range(self.getNumTrees)]
        )

        @F.arrow_udf("double")
        def forest_mean(*features: pa.Array) -> pa.Array:
            feature_matrix = np.stack(
                [feature.to_numpy(zero_copy_only=False) for feature in features]
            )
            return pa.array(_mean_prediction(forest, feature_matrix))

        features = (F.col(name).cast("double") for name in self.columns)
        return dataset.withColumn(self.getPredictionCol(), forest_mean(*features))


# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
