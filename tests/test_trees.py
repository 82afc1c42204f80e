"""Trees trained on row blocks match those MLlib trains on the same rows with the same seed."""

from functools import partial
from unittest.mock import patch

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from pricetide.ml import bagging, forest, trees
from pricetide.ml.bagging import (
    BLOCK_ROWS,
    build_bagged_blocks,
    compute_bin_edges,
    unpack_block,
)
from pricetide.ml.forest import ForestSettings, PriceForestEstimator, get_forest_model
from pricetide.schemas import FEATURES


def generate_training_examples(spark, num_rows: int):
    """Generate examples with a constant feature, an often-zero low-cardinality feature and a partly constant target."""
    feature_exprs = (
        f"hash(id, '{name}') / 1e9 AS {name}"
        for name in ("high", "low", "close", "sma", "rsi")
    )
    target_expr = "if(high > 1, 2, close * volume + hash(id) / 1e9) AS target"
    return (
        spark.range(num_rows)
        .selectExpr("1D AS open", "id % 4 AS volume", *feature_exprs, target_expr)
        .select(*FEATURES, "target")
    )


def assert_trees_match_mllib(train_df, settings: ForestSettings) -> None:
    actual = get_forest_model(PriceForestEstimator(settings).fit(train_df))
    repartitioned_df = forest._repartition_deterministically(train_df, train_df.count())
    expected = RandomForestRegressor(
        labelCol="target",
        numTrees=settings.trees,
        maxDepth=settings.depth,
        maxBins=settings.bins,
        minInstancesPerNode=settings.min_leaf_rows,
        featureSubsetStrategy="all",
        seed=settings.seed,
    ).fit(
        VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
            repartitioned_df
        )
    )
    assert (
        actual.toDebugString.splitlines()[1:] == expected.toDebugString.splitlines()[1:]
    )
    assert actual.featureImportances.toArray() == pytest.approx(
        expected.featureImportances.toArray()
    )


@pytest.mark.parametrize(
    ("rows", "depth", "bins"), [(2, 2, 64), (40, 0, 64), (900, 6, 64), (15_000, 3, 300)]
)
def test_trees_match_mllib(spark, rows, depth, bins):
    assert_trees_match_mllib(
        generate_training_examples(spark, rows),
        ForestSettings(7, depth, bins, relative=False),
    )


def test_trees_match_mllib_with_multiple_blocks_per_task_and_passes_per_level(spark):
    with (
        patch.object(forest, "_partitions", return_value=1),
        patch.object(trees, "HISTOGRAM_BYTES", 60_000),
    ):
        assert_trees_match_mllib(
            generate_training_examples(spark, 2 * BLOCK_ROWS + 9),
            ForestSettings(3, 3, relative=False),
        )


def test_blocks_store_all_rows_and_bootstrap_counts_compactly(spark):
    num_rows = 2 * BLOCK_ROWS + 9
    train_df = (
        generate_training_examples(spark, num_rows)
        .withColumn("volume", F.col("volume").cast("double"))
        .coalesce(1)
    )
    edges = compute_bin_edges(train_df.drop("target"), num_rows, bins=64, seed=1)
    blocks = build_bagged_blocks(train_df, edges, trees=100, seed=1, tasks=2).collect()
    unpacked = [unpack_block(block, edges, 100) for block in blocks]
    assert sum(len(labels) for _, labels, _ in unpacked) == num_rows
    assert sum(
        counts.sum(axis=1) for _, _, counts in unpacked
    ).tolist() == pytest.approx([num_rows] * 100, rel=0.02)
    assert sum(len(field) for block in blocks for field in block[1:]) < 60 * num_rows


def test_bootstrap_counts_are_packed_into_fewer_records_than_input_rows(spark):
    row_ids_df = spark.range(0, 4000, numPartitions=2).select(
        F.monotonically_increasing_id().alias("row")
    )
    assert bagging._draw_bootstrap_counts(row_ids_df, trees=100, seed=1).count() == 500


def flatten_nodes(nodes: list[trees.Node]) -> list[trees.Node]:
    return [
        subtree_node
        for node in nodes
        for subtree_node in (node, *flatten_nodes(node.children))
    ]


@pytest.mark.parametrize("histogram_bytes", [trees.HISTOGRAM_BYTES, 60_000])
def test_histogram_subtraction_builds_same_trees_from_fewer_rows(
    spark, histogram_bytes
):
    train_df = (
        generate_training_examples(spark, BLOCK_ROWS + 9)
        .selectExpr("high", "low", "close", "target + sma")
        .coalesce(1)
    )
    edges = compute_bin_edges(
        train_df.select("high", "low", "close"), BLOCK_ROWS + 9, bins=150, seed=1
    )

    def train_trees(min_subtraction_rows: int) -> tuple[list[trees.Node], float]:
        with (
            patch.multiple(
                trees,
                MIN_HEIR_ROWS=min_subtraction_rows,
                HISTOGRAM_BYTES=histogram_bytes,
            ),
            patch.object(trees, "_route", wraps=trees._route) as route_spy,
        ):
            roots = trees.grow_trees(
                blocks_df, edges, trees=3, depth=3, min_leaf_rows=500
            )
        aggregated_nodes = [
            call.args[0][node_id]
            for call in route_spy.call_args_list
            for node_id in call.args[1]
            if node_id > 1
        ]
        return flatten_nodes(roots), sum(node.sums[0] for node in aggregated_nodes)

    with forest._cached(
        build_bagged_blocks(train_df, edges, trees=3, seed=1, tasks=2)
    ) as blocks_df:
        (actual, aggregated_rows), (expected, baseline_rows) = train_trees(
            1
        ), train_trees(10**9)
    assert aggregated_rows <= baseline_rows / 2
    for node, expected_node in zip(actual, expected, strict=True):
        assert (node.feature, node.last_left, node.sums[0]) == (
            expected_node.feature,
            expected_node.last_left,
            expected_node.sums[0],
        )
        assert node.sums == pytest.approx(expected_node.sums, rel=1e-9)


def test_batched_root_histograms_exactly_match_per_tree_histograms(spark):
    train_df = generate_training_examples(spark, BLOCK_ROWS + 9).coalesce(1)
    edges = compute_bin_edges(train_df.drop("target"), BLOCK_ROWS + 9, bins=64, seed=1)
    routes = {tree: trees._route({}, [1], 64) for tree in (0, 2, 3)}
    with forest._cached(
        build_bagged_blocks(train_df, edges, trees=4, seed=1, tasks=1)
    ) as blocks_df:
        batched, per_tree = (
            blocks_df.mapInArrow(
                partial(build_fn, routes=routes, edges=edges, trees=4),
                trees._HISTOGRAMS,
            ).collect()
            for build_fn in (trees._build_root_histograms, trees._build_histograms)
        )
    assert len(batched) == 3
    assert batched == per_tree


def test_single_tree_matches_mllib(spark):
    assert_trees_match_mllib(
        generate_training_examples(spark, 900), ForestSettings(1, 2, relative=False)
    )
