"""SparkSession setup for the CLI, plus session helpers. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Configure shuffle partitions, memory and other sizing via `spark-submit` or `settings`."""
    builder = SparkSession.builder.appName("pricetide").config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            # Recording a Python call site for every column expression makes wide plans slow to build.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Window functions are expensive per shuffled byte, so even small shuffles should use every core.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
            # Streams rerun the same plans every micro-batch; the default cache is too small for their generated code.
            "spark.sql.codegen.cache.maxEntries": "1000",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")
