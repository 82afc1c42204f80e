"""Pack training rows into blocks of binned features, labels and per-tree bootstrap counts for tree training."""

import sys
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sized so a block's columns fit in the CPU cache. A power of two guarantees that no block spans two partitions.
BLOCK_ROWS = 2**15

_ROW_NUMBERS_PER_PARTITION = 2**33
_MIN_ROWS_FOR_EDGES = 10_000
_MAX_COUNTS_PER_CHUNK = 2**10
# Header that precedes an int[] in a Java serialization stream.
_JAVA_INT_ARRAY_HEADER = bytes.fromhex("75 72 0002 5b49 4dba602676eab2a5 02 0000 78 70")


def compute_bin_edges(
    features_df: DataFrame, row_count: int, bins: int, seed: int
) -> list[np.ndarray]:
    """Compute edges for at most `bins` roughly equal-frequency bins per column, using the same sample as MLlib."""
    spark, bins = features_df.sparkSession, min(bins, row_count)
    fraction = min(1.0, max(bins**2, _MIN_ROWS_FOR_EDGES) / row_count)
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sample_rdd = features_df._jdf.javaRDD().sample(False, fraction, sample_seed)
    sample = DataFrame(
        spark._jsparkSession.createDataFrame(sample_rdd, features_df._jdf.schema()),
        spark,
    ).toArrow()
    return [
        _compute_column_edges(column.to_numpy(), fraction * row_count, bins)
        for column in sample.columns
    ]


def _compute_column_edges(
    sample: np.ndarray, expected_rows: float, bins: int
) -> np.ndarray:
    """Place bin edges midway between values. As in MLlib, a sample smaller than expected is padded with zeros."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (zero_count := expected_rows - counts.sum()) > 1e-6:
        zero_index = np.searchsorted(values, 0)
        values = np.insert(values, zero_index, 0)
        counts = np.insert(counts.astype(float), zero_index, zero_count)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= bins:
        return midpoints
    edges, target_count = [], expected_rows / bins
    for midpoint, (previous_count, current_count) in zip(
        midpoints, pairwise(counts.cumsum().tolist()), strict=True
    ):
        if abs(previous_count - target_count) < abs(current_count - target_count):
            edges.append(midpoint)
            target_count += expected_rows / bins
    return np.array(edges)


def _draw_bootstrap_counts(indexed_df: DataFrame, trees: int, seed: int) -> DataFrame:
    """Draw bootstrap counts per row and tree, in small chunks that start at `row`. A chunk never spans two blocks.

    MLlib's forest sampler draws one random sequence per partition, so sampling by chunk yields the same counts.
    Its output has no SQL type, so each `value` is serialized and later decoded by `_deserialize_counts`.
    """
    spark = indexed_df.sparkSession
    chunk_size = max(1, _MAX_COUNTS_PER_CHUNK >> trees.bit_length())
    encoders = spark._jvm.org.apache.spark.sql.Encoders
    sampler = spark._jvm.org.apache.spark.ml.tree.impl.BaggedPoint
    chunks_rdd = getattr(
        indexed_df.select("row").filter(F.col("row") % chunk_size == 0)._jdf, "as"
    )(encoders.LONG()).rdd()
    default_weight_fn = getattr(sampler, "convertToBaggedRDD$default$5")()
    bagged_rdd = sampler.convertToBaggedRDD(
        chunks_rdd, 1.0, chunk_size * trees, True, default_weight_fn, seed
    )
    java_encoder = encoders.javaSerialization(
        spark._jvm.java.lang.Class.forName("java.io.Serializable")
    )
    serialized_df = DataFrame(
        spark._jsparkSession.createDataset(bagged_rdd, java_encoder).toDF(), spark
    )
    first_row = F.col("lot") + F.col("lot") % _ROW_NUMBERS_PER_PARTITION * (
        chunk_size - 1
    )
    return serialized_df.withColumn("lot", F.monotonically_increasing_id()).select(
        first_row.alias("row"), "value"
    )


def _deserialize_counts(serialized: bytes) -> np.ndarray:
    """Extract the single length-prefixed integer array from a Java-serialized chunk."""
    start = serialized.index(_JAVA_INT_ARRAY_HEADER) + len(_JAVA_INT_ARRAY_HEADER)
    return np.frombuffer(
        serialized, ">i4", int.from_bytes(serialized[start : start + 4]), start + 4
    ).astype(np.uint8)


def _group_into_blocks(
    batches: Iterator[pa.RecordBatch], block_size: int
) -> Iterator[tuple[int, pa.Table]]:
    """Regroup batches by `row_id // block_size`. The first column must hold the row IDs in ascending order."""

    def iter_block_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in filter(len, batches):
            row_ids = batch[0].to_numpy()
            for block_id in range(
                row_ids[0] // block_size, row_ids[-1] // block_size + 1
            ):
                start, end = np.searchsorted(
                    row_ids, [block_id * block_size, (block_id + 1) * block_size]
                )
                yield block_id, batch.slice(start, end - start)

    for block_id, slices in groupby(iter_block_slices(), itemgetter(0)):
        yield block_id, pa.Table.from_batches(map(itemgetter(1), slices))


def _pack_rows(
    batches: Iterator[pa.RecordBatch], edges: Sequence[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    for block_id, table in _group_into_blocks(batches, BLOCK_ROWS):
        _, *features, labels = (column.to_numpy() for column in table.columns)
        binned = np.array(
            list(map(np.searchsorted, edges, features)), _bin_dtype(edges)
        )
        yield pa.record_batch(
            {
                "block": [block_id],
                "binned": [binned.tobytes()],
                "labels": [labels.tobytes()],
            }
        )


def _pack_bootstrap_counts(
    batches: Iterator[pa.RecordBatch], trees: int
) -> Iterator[pa.RecordBatch]:
    for block_id, chunks in _group_into_blocks(batches, BLOCK_ROWS):
        counts = np.concatenate(
            list(map(_deserialize_counts, chunks["value"].to_pylist()))
        ).reshape(-1, trees)
        counts_by_tree = (
            np.pad(counts, ((0, BLOCK_ROWS - len(counts)), (0, 0))).T.copy().tobytes()
        )
        yield pa.record_batch(
            {
                "block": [block_id],
                "counts": [pa.compress(counts_by_tree, "zstd", asbytes=True)],
            }
        )


def _bin_dtype(edges: Sequence[np.ndarray]) -> np.dtype:
    return np.min_scalar_type(max(map(len, edges)))


def build_bagged_blocks(
    examples_df: DataFrame,
    edges: Sequence[np.ndarray],
    trees: int,
    seed: int,
    tasks: int,
) -> DataFrame:
    """Pack examples into one row per block, spread evenly over `tasks` partitions. Decode rows with `unpack_block`.

    The label must be the last column. The input is read twice, so its partitioning and row order must be deterministic.
    """
    indexed_df = examples_df.select(F.monotonically_increasing_id().alias("row"), "*")
    blocks_df = indexed_df.mapInArrow(
        partial(_pack_rows, edges=edges), "block long, binned binary, labels binary"
    )
    counts_df = _draw_bootstrap_counts(indexed_df, trees, seed).mapInArrow(
        partial(_pack_bootstrap_counts, trees=trees), "block long, counts binary"
    )
    source_partition = F.expr(f"block div {_ROW_NUMBERS_PER_PARTITION // BLOCK_ROWS}")
    target_partition = F.pmod(
        source_partition + F.col("block") % (_ROW_NUMBERS_PER_PARTITION // BLOCK_ROWS),
        F.lit(tasks),
    ).cast("int")
    return (
        blocks_df.join(counts_df.hint("merge"), "block")
        .repartitionById(tasks, target_partition)
        .sortWithinPartitions("block")
    )


def unpack_block(
    block: Sequence, edges: Sequence[np.ndarray], trees: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode a block into bin indices (features x rows), labels and bootstrap counts (trees x rows)."""
    _, binned, labels, counts = block
    bin_indices = np.frombuffer(binned, _bin_dtype(edges)).reshape(len(edges), -1)
    padded_counts = np.frombuffer(
        pa.decompress(counts, BLOCK_ROWS * trees, "zstd"), np.uint8
    ).reshape(trees, BLOCK_ROWS)
    return bin_indices, np.frombuffer(labels), padded_counts[:, : bin_indices.shape[1]]


# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
