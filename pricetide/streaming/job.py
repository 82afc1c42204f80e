"""Base class for streaming jobs: checkpointing, triggers and exactly-once output.

On restart, Spark replays the uncommitted micro-batch with the same batch ID. The tables in
`pricetide.sources.batched` skip batch IDs they have already committed, so no row is lost or duplicated.
"""

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pricetide.sources.files import join_path
from pricetide.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

_QUERY_DEFAULTS = {
    # State grows with the input, so use RocksDB to keep it on executor disk instead of the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, so that a query can copy them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamJob(ABC):
    """A streaming job that maintains its tables and checkpoint under the `output` directory."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = output

    def with_state(self, stream_df: DataFrame) -> DataFrame:
        """Apply any transformations that use Spark's state store."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process and write one micro-batch. Must be idempotent: the same rows and batch ID may be replayed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def flush(self) -> None:
        """Emit any buffered results after the input has ended and the query has stopped."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute', or with `availableNow` if none is given."""
        transformed_df = self.with_state(stream_df)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                # A stateful plan must be fully evaluated exactly once, regardless of how `apply` uses the batch.
                self.apply(
                    batch_df if transformed_df is stream_df else materialize(batch_df),
                    batch_id,
                )
            log.info("Stored micro-batch %d in %s.", batch_id, self.output)

        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            transformed_df.writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        with _temporary_conf_defaults(self.spark, _QUERY_DEFAULTS):
            return writer.option(
                "checkpointLocation", join_path(self.output, "checkpoint")
            ).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df).awaitTermination()
