"""Distributed connected components for graphs too large for a single machine.

Each iteration links every node to its smallest neighbour and applies pointer jumping, then each task contracts its
edges into stars. Long paths shrink by at least half per iteration. The algorithm converges when only stars remain.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.llm.steps import KeyCounts, salted_join, store, store_with_metrics

EDGES_PER_TASK = 1_000_000

_BATCHES_PER_CHUNK = 100


def _to_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Process edges in bounded chunks, linking each node to the smallest node of its component within the chunk."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        edges = pa.Table.from_batches(chunk)
        nodes, endpoints = np.unique(
            [edges["high"].to_numpy(), edges["low"].to_numpy()], return_inverse=True
        )
        roots = np.arange(len(nodes))
        while ((endpoints := roots[endpoints])[0] != endpoints[1]).any():
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while (roots[roots] != roots).any():
                roots = roots[roots]
        is_leaf = nodes[roots] != nodes
        yield pa.record_batch({"high": nodes[is_leaf], "low": nodes[roots[is_leaf]]})


def _contract_edges(
    input_edges: DataFrame, src: Column, dst: Column, edges_per_task: int
) -> DataFrame:
    edges = input_edges.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    edges, metrics = store_with_metrics(edges, rows=F.count("*"))
    # Prefer fewer, larger partitions: the more edges a task holds, the more components it can merge.
    repartitioned = edges.repartition(metrics["rows"] // edges_per_task + 1)
    return store(
        repartitioned.mapInArrow(_to_star_edges, "high long, low long").distinct()
    )


def connected_components(
    input_edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each non-isolated `node` with the smallest node of its `component`. `input_edges` has two long columns."""
    edges = _contract_edges(input_edges, input_edges[0], input_edges[1], edges_per_task)
    while True:
        endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
        nodes, metrics = store_with_metrics(
            endpoints.groupBy("node").agg(
                F.min("low").alias("parent"), F.count("*").alias("count")
            ),
            unsettled=F.count_if(
                (F.col("parent") < F.col("node")) & (F.col("count") > 1)
            ),
            total=F.sum("count"),
            largest=F.max("count"),
        )
        if not metrics["unsettled"]:
            return nodes.select("node", F.col("parent").alias("component"))
        for endpoint, other_endpoint in (("high", "low"), ("low", "high")):
            parents = nodes.withColumnsRenamed(
                {"node": endpoint, "parent": f"{endpoint}_parent"}
            )
            degrees = KeyCounts(parents, metrics["total"], metrics["largest"])
            edges = salted_join(
                edges, parents.drop("count"), [endpoint], other_endpoint, degrees
            )
        new_src = F.when(F.col("low") == F.col("high_parent"), F.col("high")).otherwise(
            F.col("high_parent")
        )
        edges = _contract_edges(edges, new_src, F.col("low_parent"), edges_per_task)
