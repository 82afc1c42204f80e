"""Parquet tables with atomic batch writes that need no table format library on the classpath.

Each batch is written to its own numbered folder and committed with a completion marker. Partial writes are therefore
invisible to readers, retries are idempotent, and write cost scales with the batch size rather than the table size.
A table supports one writer at a time, and batch IDs must increase.
"""

import json
from collections.abc import Iterator, Sequence
from math import inf

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricetide.sources.files import (
    join_path,
    finished_children,
    read_completion_marker,
    write_hint,
    mark_finished,
    read_hint,
)
from pricetide.sources.formats import write_parquet

_REMOVED = "_removed"
_BATCH = "_batch"
_BUCKET = "key_bucket"


class AppendTable:
    """An append-only table.

    A hint file points to the latest batch and each batch to its predecessor, so recent lookups need no folder listing.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location

    def batches(self, after: float = -1, before: float = inf) -> Iterator[int]:
        """Yield the committed batch IDs strictly between `after` and `before`, latest first."""
        batch_id = self._latest()
        while batch_id > after:
            if batch_id < before:
                yield batch_id
            batch_id = self.facts(batch_id)["previous"]

    def last_batch(self, before: float = inf) -> int:
        """Return the latest committed batch ID below `before`, or -1 if there is none."""
        return next(self.batches(before=before), -1)

    def facts(self, batch: int) -> dict:
        """Return the batch's commit metadata, or an empty dict if it isn't committed."""
        return json.loads(
            read_completion_marker(self.spark, self.folder(batch)) or "{}"
        )

    def append(
        self,
        rows: DataFrame,
        batch: int,
        partition_by: Sequence[str] = (),
        **metadata: object,
    ) -> None:
        """Append the rows under the given batch ID, unless that batch is already committed."""
        if not self.facts(batch):
            previous_batch = self.last_batch(before=batch)
            write_hint(self.spark, self.location, f"{batch} {previous_batch}")
            write_parquet(rows, self.folder(batch), partition_by=partition_by)
            commit_metadata = {
                "previous": previous_batch,
                "schema": rows.schema.jsonValue(),
                **metadata,
            }
            mark_finished(self.spark, self.folder(batch), json.dumps(commit_metadata))

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        batch_ids = self._listed() if batch_ids is None else batch_ids
        return self._read_folders(
            list(map(self.folder, batch_ids)), max(batch_ids, default=-1)
        )

    def folder(self, batch: int) -> str:
        return join_path(self.location, f"batch_{batch:010d}")

    def _read_folders(self, folders: Sequence[str], last_batch: int) -> DataFrame:
        if last_batch < 0:
            raise FileNotFoundError(f"Nothing has been written to {self.location} yet.")
        schema = StructType.fromJson(self.facts(last_batch)["schema"])
        return self.spark.read.schema(schema).parquet(*folders)

    def _latest(self) -> int:
        """Return the latest committed batch ID. The hint is written ahead of the batch, so it includes a fallback ID."""
        match read_hint(self.spark, self.location).split():
            case [started_batch, previous_batch]:
                return int(
                    started_batch if self.facts(int(started_batch)) else previous_batch
                )
            case _:
                return max(self._listed(), default=-1)

    def _listed(self) -> list[int]:
        return [
            int(name.removeprefix("batch_"))
            for name in finished_children(self.spark, self.location)
        ]


class CompactingTable(AppendTable):
    """An append-only table that compacts small batches, for long-running streams whose output is read in full.

    Every `span` batch IDs are compacted into one batch of a nested table, whose own span is `fan_in` times larger, up
    to `levels` deep. With the defaults, a row is written at most three times, and a year of one-minute batches is read
    from fewer than 260 folders without a listing. Cleanup of compacted batches is left to the storage retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        fan_in: int = 64,
        levels: int = 2,
        span: int | None = None,
    ) -> None:
        super().__init__(spark, location)
        self._span, self._merged = span or fan_in, None
        if levels:
            self._merged = CompactingTable(
                spark,
                join_path(location, "merged"),
                fan_in,
                levels - 1,
                self._span * fan_in,
            )

    def add(self, rows: DataFrame, batch: int) -> None:
        """Append a batch and compact if due. An interrupted compaction is invisible and is retried on the next call."""
        self.append(rows, batch)
        if (
            self._merged
            and batch - (last_compacted := self._merged.last_batch()) >= self._span
        ):
            uncompacted = list(self.batches(after=last_compacted, before=batch + 1))
            self._merged.add(self.read(uncompacted).hint("rebalance"), batch)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        return (
            self._read_folders(*self._fewest_folders())
            if batch_ids is None
            else super().read(batch_ids)
        )

    def _fewest_folders(self) -> tuple[list[str], int]:
        """Return the folders that cover every row exactly once, and the latest batch ID they include."""
        folders, last_compacted = (
            self._merged._fewest_folders() if self._merged else ([], -1)
        )
        uncompacted = list(self.batches(after=last_compacted))
        return [*folders, *map(self.folder, uncompacted)], max(
            uncompacted, default=last_compacted
        )


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus subsequent upsert batches.

    Snapshots are hash-partitioned into `buckets` on the first key column (the *name*) and sorted by key, so reads that
    filter on a few names scan only the matching buckets and row groups.

    A new snapshot is written every `compact_after` batches to keep reads fast. Old folders are never deleted here,
    since readers may still be using them; cleanup is left to the storage retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Sequence[str],
        compact_after: int = 64,
        buckets: int = 16,
    ) -> None:
        self.keys = list(keys)
        self.compact_after = compact_after
        self.buckets = buckets
        self._snapshots = AppendTable(spark, join_path(location, "snapshots"))
        self._changes = AppendTable(spark, join_path(location, "changes"))

    def next_batch(self) -> int:
        """Return the next batch ID, or 0 if the table has never been written."""
        return max(self._snapshots.last_batch(), self._changes.last_batch()) + 1

    def upsert(
        self, rows: DataFrame, batch: int, remove_where: Column | None = None
    ) -> None:
        """Upsert rows, whose keys must be unique and non-null. Rows matching `remove_where` are treated as deletes.

        A batch that is already committed is skipped.
        """
        is_deleted = F.lit(False) if remove_where is None else remove_where
        expected_batch = self.next_batch()
        if expected_batch == 0:
            self._write_snapshot(rows.filter(~is_deleted), batch)
        elif batch >= expected_batch:
            self._changes.append(
                rows.withColumns(
                    {_REMOVED: is_deleted, _BATCH: F.lit(batch).cast("long")}
                ),
                batch,
            )
            if batch - self._snapshots.last_batch() >= self.compact_after:
                self.compact()

    def compact(self) -> None:
        """Merge all changes into a new snapshot."""
        self._write_snapshot(self.read(), self.next_batch() - 1)

    def changes(self, batch: int) -> DataFrame:
        """Return the rows upserted by a batch. Not available for the first batch, which is stored as a snapshot."""
        return (
            self._changes.read([batch]).filter(~F.col(_REMOVED)).drop(_REMOVED, _BATCH)
        )

    def read(
        self,
        before: float = inf,
        where_key: Column | None = None,
        names: Sequence | None = None,
    ) -> DataFrame:
        """Read the current table, or its state before a given batch, optionally filtered to `names`.

        `where_key` must reference key columns only.
        """
        snapshot_batch = self._snapshots.last_batch(before)
        change_batches = list(
            self._changes.batches(after=snapshot_batch, before=before)
        )
        snapshot_df = self._snapshots.read([snapshot_batch])
        key_filter = F.lit(True) if where_key is None else where_key
        if names is not None:
            buckets = self._snapshots.facts(snapshot_batch)["buckets"]
            key_type = snapshot_df.schema[self.keys[0]].dataType
            snapshot_df = snapshot_df.filter(
                F.col(_BUCKET).isin(
                    [_bucket(F.lit(name).cast(key_type), buckets) for name in names]
                )
            )
            key_filter &= F.col(self.keys[0]).isin(list(names))
        snapshot_df = snapshot_df.filter(key_filter).drop(_BUCKET)
        if not change_batches:
            return snapshot_df
        changes_df = self._changes.read(change_batches).filter(key_filter)
        latest_df = (
            self._latest_of(changes_df) if len(change_batches) > 1 else changes_df
        )
        unchanged_df = snapshot_df.join(changes_df, self.keys, "left_anti")
        return unchanged_df.select(*snapshot_df.columns).union(
            latest_df.filter(~F.col(_REMOVED)).select(*snapshot_df.columns)
        )

    def _latest_of(self, changes_df: DataFrame) -> DataFrame:
        return (
            changes_df.groupBy(*self.keys)
            .agg(F.max_by(F.struct("*"), _BATCH).alias("row"))
            .select("row.*")
        )

    def _write_snapshot(self, rows: DataFrame, batch: int) -> None:
        # Rebalancing splits skewed buckets across tasks and coalesces small ones.
        bucketed_df = rows.withColumn(
            _BUCKET, _bucket(F.col(self.keys[0]), self.buckets)
        ).hint("rebalance", _BUCKET)
        sorted_df = bucketed_df.sortWithinPartitions(_BUCKET, *self.keys)
        self._snapshots.append(sorted_df, batch, [_BUCKET], buckets=self.buckets)


class GroupedTable(KeyedTable):
    """A table with any number of rows per key, where each key's rows are replaced as a group."""

    def replace(self, keys_df: DataFrame, rows: DataFrame, batch: int) -> None:
        """Replace all rows for the keys in `keys_df` with `rows`. Keys without replacement rows are deleted."""
        tombstones_df = keys_df.select(*self.keys, F.lit(True).alias(_REMOVED))
        changes_df = rows.withColumn(_REMOVED, F.lit(False)).unionByName(
            tombstones_df, allowMissingColumns=True
        )
        if self.next_batch() == 0:
            self.upsert(rows, batch)
        else:
            self.upsert(changes_df, batch, remove_where=F.col(_REMOVED))

    def _latest_of(self, changes_df: DataFrame) -> DataFrame:
        latest_batches_df = changes_df.groupBy(*self.keys).agg(
            F.max(_BATCH).alias(_BATCH)
        )
        return changes_df.join(latest_batches_df, [*self.keys, _BATCH], "left_semi")


def _bucket(key: Column, buckets: int) -> Column:
    return F.pmod(F.hash(key), F.lit(buckets))
