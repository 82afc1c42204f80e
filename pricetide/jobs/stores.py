"""Daily tables that upsert new days and corrections without a full rewrite."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.functions.signals import is_complete
from pricetide.operators.indicators import with_indicators
from pricetide.operators.series import MERGED_SERIES_SPEC
from pricetide.operators.skew import collect_filter_keys
from pricetide.operators.updates import (
    DAY_KEY,
    compute_indicator_upserts,
    build_base_snapshot,
    compute_price_upserts,
)
from pricetide.schemas import BAR_COLUMNS, FEATURES, TABLE_SCHEMAS
from pricetide.sources.batched import KeyedTable
from pricetide.sources.files import join_path
from pricetide.sources.formats import read_stored

log = logging.getLogger(__name__)


class PriceStore:
    """One row per ticker and day, with its `status`: 'kept', 'updated' or 'inserted'."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.table = KeyedTable(spark, location, DAY_KEY)

    def create(self, prices: DataFrame) -> None:
        """Write the base price snapshot. No-op if the store already exists."""
        self.table.upsert(
            build_base_snapshot(prices).withColumn("status", F.lit("kept")), batch=0
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert the updates. The merge is idempotent, whether or not an earlier attempt completed."""
        existing = self.table.read(names=collect_filter_keys(updates, "name"))
        self.table.upsert(
            compute_price_upserts(existing, updates), self.table.next_batch()
        )

    def read(self, names: Sequence[str] | None = None) -> DataFrame:
        return self.table.read(names=names).select(*DAY_KEY, *BAR_COLUMNS, "status")


class IndicatorStore:
    """One row per ticker and day with its indicators. Incomplete rows are kept, as later indicators depend on them."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.table = KeyedTable(spark, location, DAY_KEY)

    def create(self, prices: DataFrame) -> None:
        """Write the base indicator snapshot. No-op if the store already exists."""
        self.table.upsert(
            with_indicators(build_base_snapshot(prices), MERGED_SERIES_SPEC), batch=0
        )

    def refresh(self, updates: DataFrame, batch: int | None = None) -> DataFrame:
        """Upsert and return the rows affected by the updates. The resulting table matches a full recomputation."""
        batch = self.table.next_batch() if batch is None else batch
        existing = self.table.read(
            before=batch, names=collect_filter_keys(updates, "name")
        )
        self.table.upsert(compute_indicator_upserts(existing, updates), batch)
        return self.table.changes(batch).select(*DAY_KEY, *FEATURES, "is_update")

    def read(self, names: Sequence[str] | None = None) -> DataFrame:
        return self.table.read(names=names).select(*DAY_KEY, *FEATURES)

    def enriched(self, names: Sequence[str] | None = None) -> DataFrame:
        """Return the complete rows, optionally filtered by ticker."""
        return self.read(names).filter(is_complete())


def apply_updates(spark: SparkSession, prices: str, updates: str, output: str) -> None:
    """Merge a table of updates into the `prices` and `indicators` stores, creating them on the first run."""
    base_prices = read_stored(spark, prices, TABLE_SCHEMAS["daily_prices"])
    price_updates = read_stored(spark, updates, TABLE_SCHEMAS["price_updates"])

    price_store = PriceStore(spark, join_path(output, "prices"))
    price_store.create(base_prices)
    price_store.merge(price_updates)

    indicator_store = IndicatorStore(spark, join_path(output, "indicators"))
    indicator_store.create(base_prices)
    log.info(
        "The updates reached %d rows of indicators.",
        indicator_store.refresh(price_updates).count(),
    )
