"""Store a delivery's prices and quarantined lines, and reprocess the quarantine with additional formats."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.functions.csv_fields import FieldFormats
from pricetide.schemas import PRICES_SCHEMA
from pricetide.sources.batched import AppendTable
from pricetide.sources.deliveries import (
    accepted_rows,
    file_headers,
    judge_under,
    rejected_lines,
)
from pricetide.sources.files import join_path
from pricetide.sources.lines import read_lines


class IngestBatchStore:
    """Stores each ingestion run as one batch whose `prices` and `quarantine` partitions are committed atomically.

    Prices are the union of all batches, while the quarantine comes from the latest batch only, so no line is in both.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self._headers = AppendTable(spark, join_path(location, "headers"))
        self._readings = AppendTable(spark, join_path(location, "readings"))

    def create(self, source: str, formats: FieldFormats = FieldFormats()) -> None:
        """Run the initial load of the delivery. No-op if the store already exists."""
        if self._readings.last_batch() < 0:
            lines = read_lines(self.spark, source)
            self._headers.append(
                file_headers(lines.openings), self._headers.last_batch() + 1
            )
            self._read(lines.rows, formats)

    def replay(self, formats: FieldFormats) -> DataFrame:
        """Revalidate only the quarantined lines, and return each with its new `reason` or its parsed values."""
        return self._read(self.quarantine().drop("reason"), formats).select(
            "line_id", "reason", *PRICES_SCHEMA.names
        )

    def prices(self) -> DataFrame:
        partitions = (self._part(batch, "prices") for batch in self._readings.batches())
        return accepted_rows(
            reduce(lambda acc, df: acc.union(df), partitions), "file_name", "line_id"
        )

    def quarantine(self) -> DataFrame:
        return rejected_lines(self._part(self._readings.last_batch(), "quarantine"))

    def _part(self, batch: int, partition: str) -> DataFrame:
        return self._readings.read([batch]).filter(F.col("part") == partition)

    def _read(self, lines: DataFrame, formats: FieldFormats) -> DataFrame:
        is_accepted = F.col("reason").isNull()
        batch = self._readings.last_batch() + 1
        validated = judge_under(
            self._headers.read([self._headers.last_batch()]), lines, formats
        ).withColumns(
            {
                **{
                    name: F.when(is_accepted, F.col(name))
                    for name in PRICES_SCHEMA.names
                },
                "line_text": F.when(~is_accepted, F.col("line_text")),
                "part": F.when(is_accepted, "prices").otherwise("quarantine"),
            }
        )
        self._readings.append(validated, batch, partition_by=["part"])
        return self._readings.read([batch])


def replay_quarantine(
    spark: SparkSession, store: str, formats: FieldFormats, source: str | None = None
) -> DataFrame:
    """Move quarantined lines that match `formats` to the price table. If `source` is given, create the store first."""
    ingest_store = IngestBatchStore(spark, store)
    if source:
        ingest_store.create(source)
    return ingest_store.replay(formats)
