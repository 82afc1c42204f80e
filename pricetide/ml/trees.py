"""Histogram-based regression trees, grown level by level on all training rows.

Each pass is one Spark job: tasks aggregate their row blocks into a histogram per open node, a shuffle merges them, and
only each node's best split is collected to the driver. Below the roots, a task processes one tree at a time to keep
that tree's histograms in the CPU cache. Split and stopping criteria match MLlib's trees with variance impurity.

Most rows fall in the larger of two siblings. That inheriting child (the `heir` column) uses histogram subtraction,
parent minus sibling, so its rows are not aggregated again. Node IDs start at 1 for the root, and the children of node
n are 2n and 2n + 1.
"""

import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.ml.bagging import unpack_block
from pricetide.sources.scratch import materialize, scratch_scope

HISTOGRAM_BYTES = 160 * 2**20
# Smaller nodes skip histogram subtraction: they are cheap to aggregate, and rounding error could change their split.
MIN_HEIR_ROWS = 2**16

# Nodes below this fraction of the root's sum of squared labels also skip it, as subtraction would lose precision.
_MIN_HEIR_SQUARES = 1e-6
_BYTES_PER_BIN = 3 * 8
# At this chunk size, the terms for 100 trees fit in the CPU cache and the summed sample counts fit in a uint16.
_ROWS_AT_ONCE = 256
_INHERITED = -1
_HISTOGRAMS = "tree long, node long, task long, histogram binary"
_SPLITS = """tree long, node long, feature long, last_left long, gain double, sums array<array<double>>,
    heir long, histogram binary"""


def variance(sums: Sequence):
    """Compute the variance from (count, label sum, squared label sum), given as scalars or arrays."""
    count, total, sum_squares = sums
    return (sum_squares - total * total / np.maximum(count, 1)) / np.maximum(count, 1)


@dataclass
class Node:
    """A tree node. Rows whose `feature` bin is at most `last_left` go to the first child. Leaves have no children."""

    sums: Sequence[float] = (0.0, 0.0, 0.0)
    feature: int = 0
    last_left: int = 0
    gain: float = 0.0
    children: list["Node"] = field(default_factory=list)

    @property
    def mean(self) -> float:
        return self.sums[1] / max(self.sums[0], 1)


def gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the values at `indices`, which must be in bounds. Wrap mode is NumPy's fastest way to do this."""
    return values.take(indices, mode="wrap")


def _is_impure(sums: Sequence[float]) -> bool:
    return abs(variance(sums)) >= sys.float_info.epsilon


class _Route(NamedTuple):
    """The paths from a tree's root to selected `nodes` on one level.

    For each node on the paths, a step holds its parent's index in the previous step and its own index into the output
    of `_build_split_bitmaps`.
    """

    nodes: list[int]
    steps: list[np.ndarray]


def _route(tree: Mapping[int, Node], nodes: list[int], bins: int) -> _Route:
    steps, level = [], nodes
    while level != [1]:
        parents = {
            parent: idx for idx, parent in enumerate({node // 2 for node in level})
        }
        splits = {
            parent: tree[parent].feature * bins + tree[parent].last_left
            for parent in parents
        }
        steps.append(
            np.array(
                [
                    (parents[node // 2], 2 * splits[node // 2] + node % 2)
                    for node in level
                ]
            ).T
        )
        level = list(parents)
    return _Route(nodes, steps[::-1])


def _pack_bitmaps(mask: np.ndarray) -> np.ndarray:
    """Pack the last axis into one bit per row, zero-padded to a power-of-two length."""
    packed = np.packbits(mask, axis=-1)
    padded = np.zeros(
        (*packed.shape[:-1], 1 << (packed.shape[-1] - 1).bit_length()), np.uint8
    )
    padded[..., : packed.shape[-1]] = packed
    return padded


def _build_split_bitmaps(binned: np.ndarray, bins: int) -> np.ndarray:
    """Build left and right row bitmaps for every candidate split, indexed by feature and last left bin."""
    left = np.concatenate(
        [
            _pack_bitmaps(column <= np.arange(bins).astype(column.dtype)[:, None])
            for column in binned
        ]
    )
    return np.stack([left, ~left], axis=1).reshape(2 * len(left), -1)


def _assign_rows_to_nodes(
    route: _Route, split_bitmaps: np.ndarray, in_bag: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (indices into `route.nodes`, row indices) for the in-bag rows that reach the route's nodes."""
    node_bitmaps = _pack_bitmaps(in_bag[None])
    for parent_indices, bitmap_indices in route.steps:
        node_bitmaps = node_bitmaps.take(parent_indices, axis=0)
        node_bitmaps &= split_bitmaps.take(bitmap_indices, axis=0)
    nonzero_bytes = np.flatnonzero(node_bitmaps != 0)
    set_bits = np.flatnonzero(
        np.unpackbits(gather(node_bitmaps, nonzero_bytes)).view(bool)
    )
    bit_offsets = gather(nonzero_bytes, set_bits >> 3) << 3 | set_bits & 7
    row_mask = 8 * node_bitmaps.shape[1] - 1
    return bit_offsets >> row_mask.bit_length(), bit_offsets & row_mask


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    return (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns, strict=True)
    )


def _build_root_histograms(
    batches: Iterator[pa.RecordBatch],
    routes: dict[int, _Route],
    edges: Sequence[np.ndarray],
    trees: int,
) -> Iterator[pa.RecordBatch]:
    """Specialize `_build_histograms` for roots. A bin has the same rows in every root, so all trees update at once."""
    sums = np.zeros((len(edges), max(map(len, edges)) + 1, 3, trees))
    for block in _iter_records(batches):
        binned, labels, counts = unpack_block(block, edges, trees)
        counts_by_row = counts.T.copy()
        for column, feature_sums in zip(binned, sums, strict=True):
            order = column.argsort(kind="stable")
            bin_sizes = np.bincount(column, minlength=len(feature_sums))
            for row_indices, bin_sums in zip(
                np.split(order, bin_sizes.cumsum()[:-1]), feature_sums, strict=True
            ):
                for start in range(0, len(row_indices), _ROWS_AT_ONCE):
                    chunk = row_indices[start : start + _ROWS_AT_ONCE]
                    _accumulate_rows(
                        bin_sums,
                        counts_by_row.take(chunk, axis=0),
                        gather(labels, chunk),
                    )

    serialized = [sums[..., tree].transpose(2, 0, 1).tobytes() for tree in routes]
    task_id = TaskContext.get().partitionId()
    yield pa.record_batch(
        {
            "tree": list(routes),
            "node": [1] * len(serialized),
            "task": [task_id] * len(serialized),
            "histogram": serialized,
        }
    )


def _accumulate_rows(sums: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> None:
    """Add rows to each tree's count, label sum and squared label sum, sequentially so that rounding matches MLlib."""
    sums[0] += counts.sum(axis=0, dtype=np.uint16)
    terms = np.empty((1 + len(counts), counts.shape[1]))
    label_matrix = labels.repeat(counts.shape[1]).reshape(counts.shape)
    terms[1:] = counts
    for total in sums[1:]:
        terms[0] = total
        terms[1:] *= label_matrix
        terms.sum(axis=0, out=total)


def _build_histograms(
    batches: Iterator[pa.RecordBatch],
    routes: dict[int, _Route],
    edges: Sequence[np.ndarray],
    trees: int,
) -> Iterator[pa.RecordBatch]:
    """Yield a `histogram` per node in `routes`, with the count, label sum and squared label sum by feature and bin."""
    bins = max(map(len, edges)) + 1
    weights = {
        tree: np.zeros((len(edges), len(route.nodes) * bins))
        for tree, route in routes.items()
    }
    moments = {
        tree: np.zeros(tree_weights.shape, complex)
        for tree, tree_weights in weights.items()
    }

    for block in _iter_records(batches):
        binned, labels, counts = unpack_block(block, edges, trees)
        split_bitmaps = _build_split_bitmaps(binned, bins)
        for tree, route in routes.items():
            node_indices, row_indices = _assign_rows_to_nodes(
                route, split_bitmaps, counts[tree] > 0
            )
            offsets = node_indices * bins
            weight = gather(counts[tree], row_indices).astype(float)
            label = gather(labels, row_indices)
            # Pack both moments into a complex number to accumulate them in one operation.
            moment = np.empty(len(row_indices), complex)
            np.multiply(
                np.multiply(weight, label, out=moment.real), label, out=moment.imag
            )
            for feature, column in enumerate(binned):
                bin_indices = offsets + gather(column, row_indices)
                np.add.at(weights[tree][feature], bin_indices, weight)
                np.add.at(moments[tree][feature], bin_indices, moment)

    task_id = TaskContext.get().partitionId()
    for tree, (nodes, _) in routes.items():
        moment = moments.pop(tree)
        sums = np.stack([weights.pop(tree), moment.real, moment.imag]).reshape(
            3, len(edges), -1, bins
        )
        serialized = [
            histogram.tobytes() for histogram in np.moveaxis(sums, 2, 0).copy()
        ]
        yield pa.record_batch(
            {
                "tree": [tree] * len(serialized),
                "node": nodes,
                "task": [task_id] * len(serialized),
                "histogram": serialized,
            }
        )


def _merge_child_histograms(
    parts: Iterator[list], num_features: int
) -> dict[int, np.ndarray]:
    """Merge the partial histograms of one parent's children.

    An inheriting child whose sibling belongs to another pass is handled in that pass instead.
    """
    merged, inherited = {}, {}
    for _, node, task_id, histogram in parts:
        totals = inherited if task_id == _INHERITED else merged
        totals[node] = totals.get(node, 0) + np.frombuffer(histogram).reshape(
            3, num_features, -1
        )
    for child, parent_histogram in inherited.items():
        if merged:
            difference = parent_histogram - merged[child ^ 1]
            merged[child] = np.where(difference[0] > 0, difference, 0)
    return merged


def _find_best_split(
    histogram: np.ndarray, node_sums: Sequence[float], min_leaf_rows: int
) -> dict:
    """Return the split with the highest gain, including the `sums` of the node and both children."""
    left = histogram.cumsum(axis=2)
    left, right = left.reshape(3, -1), (left[..., -1:] - left).reshape(3, -1)
    count = np.maximum(left[0] + right[0], 1)
    gains = (
        variance(node_sums)
        - left[0] / count * variance(left)
        - right[0] / count * variance(right)
    )
    gains[np.minimum(left[0], right[0]) < min_leaf_rows] = 0
    feature, last_left = divmod(best := int(gains.argmax()), histogram.shape[2])
    sums = [list(node_sums), left[:, best].tolist(), right[:, best].tolist()]
    return {
        "feature": feature,
        "last_left": last_left,
        "gain": float(gains[best]),
        "sums": sums,
    }


def _choose_inheriting_child(
    node: int,
    left_sums: Sequence[float],
    right_sums: Sequence[float],
    root_sums: Sequence[float],
) -> int:
    """Return the ID of the child whose histogram is derived by subtraction, or 0 if neither qualifies."""
    (count, _, sum_squares), child = max(
        (left_sums, 2 * node), (right_sums, 2 * node + 1)
    )
    is_large = (
        count >= MIN_HEIR_ROWS and sum_squares >= _MIN_HEIR_SQUARES * root_sums[2]
    )
    return child if is_large and _is_impure(left_sums) and _is_impure(right_sums) else 0


def _find_best_splits(
    batches: Iterator[pa.RecordBatch],
    sums: Mapping[int, Mapping],
    edges: Sequence[np.ndarray],
    min_leaf_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Merge the sorted partial histograms and yield each node's best split, plus its `histogram` if `heir` is set."""
    first_nonconstant_feature = np.argmax(
        [len(feature_edges) > 0 for feature_edges in edges]
    )
    for tree, records in groupby(_iter_records(batches), itemgetter(0)):
        splits = []
        for _, parts in groupby(records, lambda record: record[1] // 2):
            for node, histogram in _merge_child_histograms(parts, len(edges)).items():
                sums_by_node = (
                    sums[tree]
                    if node > 1
                    else {
                        1: histogram[:, first_nonconstant_feature].cumsum(axis=1)[:, -1]
                    }
                )
                split = _find_best_split(histogram, sums_by_node[node], min_leaf_rows)
                inheriting_child = (
                    _choose_inheriting_child(node, *split["sums"][1:], sums_by_node[1])
                    if split["gain"] > 0
                    else 0
                )
                subtraction_fields = {
                    "heir": inheriting_child,
                    "histogram": histogram.tobytes() if inheriting_child else b"",
                }
                splits.append(
                    {"tree": tree, "node": node, **split, **subtraction_fields}
                )
        if splits:
            yield pa.RecordBatch.from_pylist(splits)


def grow_trees(
    blocks: DataFrame,
    edges: Sequence[np.ndarray],
    trees: int,
    depth: int,
    min_leaf_rows: int,
) -> list[Node]:
    """Train trees on the cached output of `build_bagged_blocks` and return their roots.

    A level takes several passes if its histograms exceed `HISTOGRAM_BYTES`.
    """
    num_partitions = blocks.sparkSession.sparkContext.defaultParallelism
    bins = max(map(len, edges)) + 1
    nodes_per_pass = max(1, HISTOGRAM_BYTES // (len(edges) * bins * _BYTES_PER_BIN))
    forest = [{1: Node()} for _ in range(trees)]

    def materialize_splits(
        open_nodes: list[tuple[int, int]], parent_split_dfs: list[DataFrame]
    ) -> DataFrame:
        nodes_by_tree = {
            tree: [node for _, node in group]
            for tree, group in groupby(open_nodes, itemgetter(0))
        }
        routes = {
            tree: _route(forest[tree], nodes, bins)
            for tree, nodes in nodes_by_tree.items()
        }
        sums = {
            tree: {
                node: forest[tree][node].sums for node in _with_siblings_and_root(nodes)
            }
            for tree, nodes in nodes_by_tree.items()
        }
        # Skip the root fast path for a single tree, where NumPy would sum the terms in a different order.
        histogram_fn = (
            _build_root_histograms
            if not parent_split_dfs and trees > 1
            else _build_histograms
        )
        histograms_df = blocks.mapInArrow(
            partial(histogram_fn, routes=routes, edges=edges, trees=trees), _HISTOGRAMS
        )
        has_inheriting_child = (F.col("heir") > 0) & F.col("tree").between(
            min(routes), max(routes)
        )
        inherited_dfs = (
            df.filter(has_inheriting_child).select(
                "tree", "heir", F.lit(_INHERITED), "histogram"
            )
            for df in parent_split_dfs
        )
        return materialize(
            reduce(DataFrame.union, inherited_dfs, histograms_df)
            .repartition(num_partitions, "tree", F.expr("node div 2"))
            .sortWithinPartitions("tree", "node", "task")
            .mapInArrow(
                partial(
                    _find_best_splits,
                    sums=sums,
                    edges=edges,
                    min_leaf_rows=min_leaf_rows,
                ),
                _SPLITS,
            )
        )

    level, split_dfs = [(tree, 1) for tree in range(trees)], []
    with scratch_scope():
        for _ in range(max(depth, 1)):
            starts = range(0, len(level), nodes_per_pass)
            level, split_dfs = [], [
                materialize_splits(level[start : start + nodes_per_pass], split_dfs)
                for start in starts
            ]
            for tree, node_id, *split, inheriting_child in (
                row for df in split_dfs for row in df.drop("histogram").collect()
            ):
                node = forest[tree][node_id]
                node.feature, node.last_left, node.gain, (node.sums, *child_sums) = (
                    split
                )
                node.children = list(map(Node, child_sums)) if node.gain > 0 else []
                children = dict(enumerate(node.children, start=2 * node_id))
                forest[tree] |= children
                level += [
                    (tree, child)
                    for child in children.keys() - {inheriting_child}
                    if _is_impure(children[child].sums)
                ]
            level.sort()
    return [tree[1] for tree in forest]


def _with_siblings_and_root(nodes: Sequence[int]) -> set[int]:
    """Return the IDs of the nodes, their siblings and the root."""
    return {1, *nodes, *(node ^ 1 for node in nodes if node > 1)}


# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
