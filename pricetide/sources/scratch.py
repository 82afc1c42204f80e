"""Intermediate tables stored in the cluster's shared checkpoint folder, so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from pricetide.session import is_local
from pricetide.sources.files import TemporaryFolder, join_path

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach."
    )


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder in shared storage, deleted when the enclosing `scratch_scope` or the application exits."""
    folder = TemporaryFolder(spark, _get_checkpoint_dir(spark), f"pricetide-{purpose}")
    _scoped_folders.get([]).append(folder)
    return folder.location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in the block on exit, so they don't accumulate in long-running jobs."""
    created_folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back, so it is computed only once.

    Unlike a cache, the result survives executor loss, needs no `unpersist`, and allows downstream column pruning.
    """
    spark = df.sparkSession
    location = join_path(create_scratch_folder(spark, "step"), "rows")
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def materialize_in_order(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame. Unlike `materialize`, this preserves partitions and their order."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        folder = TemporaryFolder(
            spark, _get_checkpoint_dir(spark), "pricetide-checkpoints"
        )
        spark.sparkContext.setCheckpointDir(folder.location)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize the DataFrame and return it with the aggregate metrics observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized_df, observation.get
