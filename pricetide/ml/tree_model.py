"""Conversion of trained trees to a standard MLlib model for scoring, feature importances and persistence."""

import json
import time
import uuid
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import SparkSession

from pricetide.ml.trees import Node, variance
from pricetide.sources.files import join_path
from pricetide.sources.scratch import create_scratch_folder, scratch_scope
from pricetide.sources.tables import create_small_dataframe

_TREE_METADATA_SCHEMA = "treeID int, metadata string, weights double"
_NODE_DATA_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: long,
    gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""
_NO_SPLIT = (-1.0, -1, -1, (-1, [], -1))


def _flatten_preorder(
    node: Node, edges: Sequence[np.ndarray], max_depth: int, node_id: int = 0
) -> list[tuple]:
    """Return node records in preorder down to `max_depth`, merging sibling leaves with equal predictions."""
    impurity_fields = (float(variance(node.sums)), list(node.sums), int(node.sums[0]))
    if not (max_depth and node.children):
        return [(node_id, node.mean, *impurity_fields, *_NO_SPLIT)]
    left = _flatten_preorder(node.children[0], edges, max_depth - 1, node_id + 1)
    right = _flatten_preorder(
        node.children[1], edges, max_depth - 1, node_id + 1 + len(left)
    )
    if len(left) == len(right) == 1 and (prediction := left[0][1]) == right[0][1]:
        return [(node_id, prediction, *impurity_fields, *_NO_SPLIT)]
    split = (node.feature, [float(edges[node.feature][node.last_left])], -1)
    return [
        (
            node_id,
            node.mean,
            *impurity_fields,
            node.gain,
            node_id + 1,
            node_id + 1 + len(left),
            split,
        ),
        *left,
        *right,
    ]


def _build_metadata_json(
    spark: SparkSession,
    class_name: str,
    params: Mapping[str, object],
    num_features: int,
) -> str:
    return json.dumps(
        {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": f"{class_name}_{uuid.uuid4().hex[:12]}",
            "timestamp": time.time_ns() // 10**6,
            "sparkVersion": spark.version,
            "paramMap": params,
            "defaultParamMap": {},
            "numFeatures": num_features,
            "numTrees": params.get("numTrees", 1),
        }
    )


def as_mllib_model(
    spark: SparkSession,
    roots: Sequence[Node],
    edges: Sequence[np.ndarray],
    params: Mapping[str, object],
) -> RandomForestRegressionModel:
    """Convert the trees to an MLlib forest, truncated at the `maxDepth` in `params`.

    MLlib only accepts external trees in its persistence format, so they are written to scratch storage and loaded back.
    """
    node_records = [
        (tree_id, node)
        for tree_id, root in enumerate(roots)
        for node in _flatten_preorder(root, edges, params["maxDepth"])
    ]
    tree_metadata = [
        (
            tree_id,
            _build_metadata_json(spark, "DecisionTreeRegressionModel", {}, len(edges)),
            1.0,
        )
        for tree_id in range(len(roots))
    ]
    forest_metadata = [
        [_build_metadata_json(spark, "RandomForestRegressionModel", params, len(edges))]
    ]
    with scratch_scope():
        model_path = create_scratch_folder(spark, "forest")
        create_small_dataframe(spark, forest_metadata, "value string").coalesce(
            1
        ).write.text(join_path(model_path, "metadata"))
        create_small_dataframe(spark, tree_metadata, _TREE_METADATA_SCHEMA).coalesce(
            1
        ).write.parquet(join_path(model_path, "treesMetadata"))
        create_small_dataframe(spark, node_records, _NODE_DATA_SCHEMA).write.parquet(
            join_path(model_path, "data")
        )
        return RandomForestRegressionModel.load(model_path)
