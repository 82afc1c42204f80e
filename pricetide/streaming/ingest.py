"""Incrementally ingest price CSV files into Parquet with exactly-once semantics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.functions.numbers import sum_or_zero
from pricetide.sources.batched import CompactingTable
from pricetide.sources.deliveries import accepted_rows, judge_lines, rejected_lines
from pricetide.sources.files import join_path
from pricetide.sources.lines import number_lines
from pricetide.sources.scratch import materialize
from pricetide.streaming.job import StreamJob


class CsvIngest(StreamJob):
    """Appends valid lines to `prices` and rejected lines to `quarantine`.

    The input is either `stream_text` over a landing directory, or a table of lines in which no file is split across
    micro-batches. `file_name` and `line_no` uniquely identify a line across batches.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.prices = CompactingTable(spark, join_path(output, "prices"))
        self.quarantine = CompactingTable(spark, join_path(output, "quarantine"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        validated_df = (
            judge_lines(batch_df)
            if "line_no" in batch_df.columns
            else judge_lines(*number_lines(batch_df))
        )
        # Parse once for both tables, and retain the raw text only for quarantined lines.
        validated_df = materialize(
            validated_df.withColumn(
                "line_text", F.when(F.col("reason").isNotNull(), F.col("line_text"))
            )
        )
        self.prices.add(accepted_rows(validated_df, "file_name", "line_no"), batch_id)
        self.quarantine.add(rejected_lines(validated_df).drop("line_id"), batch_id)

    def result(self) -> DataFrame:
        """Return per-file accepted and rejected counts, plus the total volume and latest date of accepted rows."""
        lines_df = self.prices.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return lines_df.groupBy("file_name").agg(
            F.count_if(F.col("reason").isNull()).alias("accepted_rows"),
            F.count("reason").alias("rejected_rows"),
            sum_or_zero("volume").alias("total_volume"),
            F.max("date").alias("date_max"),
        )
