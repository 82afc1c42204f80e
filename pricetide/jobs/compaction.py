"""Intraday bar store that ingests many small deliveries and compacts them into a few files per trading day.

Compaction writes the partitions affected by new deliveries to a new directory and validates them. A single commit log
entry then switches readers to the new files and marks those deliveries as compacted. Nothing is deleted; cleanup is
left to the storage retention policy.
"""

import uuid
from collections.abc import Mapping
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricetide.functions.labels import format_iso_date
from pricetide.functions.numbers import finite_or_null
from pricetide.operators.skew import repartition_by_size
from pricetide.schemas import TABLE_SCHEMAS
from pricetide.sources.batched import AppendTable
from pricetide.sources.files import join_path
from pricetide.sources.formats import (
    list_data_files,
    read_stored,
    stored_bytes,
    write_parquet,
)
from pricetide.sources.tables import create_small_dataframe

TARGET_FILE_BYTES = 128 * 1024 * 1024
UNDATED = "undated"

_BARS = TABLE_SCHEMAS["intraday_prices"]
_DAY = "trading_day"
_BAR_KEY = [_DAY, "name", "bar_id"]
_BEFORE = f"{_DAY} string, deliveries long, rows_before long"
_REPORT = f"{_BEFORE}, bar_count long, ticker_count long, mean_close double, file_count long, size_bytes long"


class CompactionError(RuntimeError):
    """Raised when the compacted files don't match the source data. The store is left unchanged."""


class FeedStore:
    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark, self.location = spark, location
        self._deliveries = AppendTable(spark, join_path(location, "deliveries"))
        self._log = AppendTable(spark, join_path(location, "compactions"))

    def append(self, bars: DataFrame) -> None:
        """Append bars, with one delivery partition per publication date."""
        batch_df = bars.select(
            *_BARS.names, F.col("published_at").cast("date").alias("delivery")
        )
        self._deliveries.append(
            batch_df, self._deliveries.last_batch() + 1, partition_by=["delivery"]
        )

    def read(self) -> DataFrame:
        """Return all compacted and pending bars with their `trading_day`."""
        state = self._state()
        return self._compacted(state["folders"]).unionByName(
            self._pending(state["through"]).drop("delivery")
        )

    def compact(self, target_file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
        """Deduplicate and rewrite the partitions with new bars. Return before and after statistics for each day."""
        state = self._state()
        last_batch_id = self._deliveries.last_batch()
        pending = self._pending(state["through"], last_batch_id)
        days = {day for (day,) in pending.select(_DAY).distinct().collect()}
        if not days:
            return create_small_dataframe(self.spark, [], _REPORT)
        affected_folders = {
            day: folder for day, folder in state["folders"].items() if day in days
        }
        source_df = pending.unionByName(
            self._compacted(affected_folders), allowMissingColumns=True
        )
        stats_before = (
            source_df.groupBy(_DAY)
            .agg(F.count_distinct("delivery"), F.count("*"))
            .collect()
        )

        source_paths = [
            join_path(self.location, folder, f"{_DAY}={day}")
            for day, folder in affected_folders.items()
        ]
        source_paths += map(
            self._deliveries.folder,
            self._deliveries.batches(state["through"], last_batch_id + 1),
        )
        total_rows = sum(rows for _, _, rows in stats_before)
        row_bytes = stored_bytes(self.spark, source_paths) / total_rows
        deduped_df = repartition_by_size(
            source_df.drop("delivery"), total_rows, *_BAR_KEY
        ).dropDuplicates(_BAR_KEY)
        folder, file_stats = self._rewrite(
            deduped_df,
            {day: rows * row_bytes for day, _, rows in stats_before},
            target_file_bytes,
        )
        compacted_df = self._compacted(dict.fromkeys(days, folder))
        expected_hashes = repartition_by_size(
            _hash_bars(source_df), total_rows, "fingerprint"
        ).distinct()
        if _checksums(expected_hashes) != _checksums(_hash_bars(compacted_df)):
            raise CompactionError(
                f"The files in {folder} differ from the bars that they were to replace."
            )

        stats_after = compacted_df.groupBy(_DAY).agg(
            F.count("*").alias("bar_count"),
            F.count_distinct("name").alias("ticker_count"),
            F.avg(finite_or_null("close")).alias("mean_close"),
        )
        report_rows = [(*row, *file_stats[row[_DAY]]) for row in stats_before]
        report = create_small_dataframe(
            self.spark, report_rows, f"{_BEFORE}, file_count long, size_bytes long"
        ).join(stats_after, _DAY)
        commit_id = self._log.last_batch() + 1
        folders = state["folders"] | dict.fromkeys(days, folder)
        self._log.append(
            report.select(*StructType.fromDDL(_REPORT).names),
            commit_id,
            through=last_batch_id,
            folders=folders,
        )
        return self._log.read([commit_id])

    def _state(self) -> dict:
        """Return the last compacted batch id and the current directory for each trading day."""
        return self._log.facts(self._log.last_batch()) or {"through": -1, "folders": {}}

    def _together(self, parts: list[DataFrame], extra_ddl: str) -> DataFrame:
        empty_df = create_small_dataframe(
            self.spark, [], f"{_BARS.toDDL()}, {extra_ddl}"
        )
        return reduce(lambda acc, df: acc.unionByName(df), parts, empty_df)

    def _pending(self, after: int, through: float = float("inf")) -> DataFrame:
        parts = [
            self._deliveries.read([batch_id])
            for batch_id in self._deliveries.batches(after, through + 1)
        ]
        day = F.coalesce(format_iso_date(F.col("ts").cast("date")), F.lit(UNDATED))
        return self._together(parts, "delivery date").withColumn(_DAY, day)

    def _compacted(self, folders: Mapping[str, str]) -> DataFrame:
        def read_active_partitions(folder: str) -> DataFrame:
            df = self.spark.read.schema(f"{_BARS.toDDL()}, {_DAY} string").parquet(
                join_path(self.location, folder)
            )
            return df.filter(
                F.col(_DAY).isin(
                    [day for day, day_folder in folders.items() if day_folder == folder]
                )
            )

        return self._together(
            [
                read_active_partitions(folder)
                for folder in sorted(set(folders.values()))
            ],
            f"{_DAY} string",
        )

    def _rewrite(
        self, bars: DataFrame, sizes: Mapping[str, float], target: int
    ) -> tuple[str, dict[str, tuple]]:
        """Write bars to a new directory and return it with each day's file count and size in bytes.

        Retry with the measured sizes if the estimates in `sizes` produced too many small files.
        """
        file_counts = {day: max(1, round(size / target)) for day, size in sizes.items()}
        layout = zip(
            file_counts,
            file_counts.values(),
            accumulate(file_counts.values(), initial=0),
            strict=False,
        )
        # The layout has one row per day, so it is small enough to broadcast.
        joined_df = bars.join(
            F.broadcast(
                create_small_dataframe(
                    self.spark, layout, f"{_DAY} string, files int, first int"
                )
            ),
            _DAY,
        )
        repartitioned_df = joined_df.repartitionById(
            sum(file_counts.values()),
            F.col("first") + F.pmod(F.hash("bar_id"), F.col("files")),
        )
        folder = f"days-{uuid.uuid4().hex}"
        sorted_df = repartitioned_df.select(*bars.columns).sortWithinPartitions(
            _DAY, "name", "ts"
        )
        write_parquet(
            sorted_df, join_path(self.location, folder), "snappy", partition_by=[_DAY]
        )

        day = F.regexp_extract("path", f"/{_DAY}=([^/]+)/[^/]+$", 1)
        stats_df = (
            list_data_files(self.spark, join_path(self.location, folder))
            .groupBy(day)
            .agg(F.count("*"), F.sum("length"))
        )
        file_stats = {day: (count, size) for day, count, size in stats_df.collect()}
        if any(count > 1 + 2 * size / target for count, size in file_stats.values()):
            return self._rewrite(
                bars,
                {day: min(size, sizes[day]) for day, (_, size) in file_stats.items()},
                target,
            )
        return folder, file_stats


def _hash_bars(bars: DataFrame) -> DataFrame:
    null_flags = (F.col(name).isNull() for name in _BARS.names)
    return bars.select(
        _DAY, "bar_id", F.xxhash64(*_BARS.names, *null_flags).alias("fingerprint")
    )


def _checksums(fingerprints: DataFrame) -> set:
    return set(
        fingerprints.groupBy(_DAY).agg(F.count("*"), F.bit_xor("fingerprint")).collect()
    )


def compact_store(
    spark: SparkSession,
    store: str,
    target_file_bytes: int = TARGET_FILE_BYTES,
    source: str | None = None,
) -> DataFrame:
    """Compact an intraday bar store, first appending the bars from `source` if given."""
    feed_store = FeedStore(spark, store)
    if source:
        feed_store.append(read_stored(spark, source, _BARS))
    return feed_store.compact(target_file_bytes)
