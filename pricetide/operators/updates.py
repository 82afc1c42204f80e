"""Upsert new days and corrections into daily prices, and recompute the affected indicators.

A merged table has one row per ticker and day. Each row records the `version` of its source update, or null for an
original row. Merging is therefore idempotent and independent of update order and batching.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.operators.indicators import with_indicators_over, lookback_rows
from pricetide.operators.ordering import last_per_day, last_per_group, top_per_group
from pricetide.operators.series import DAILY_SERIES_SPEC, MERGED_SERIES_SPEC, Series
from pricetide.operators.skew import stage_for_join
from pricetide.schemas import BAR_COLUMNS
from pricetide.sources.scratch import materialize

DAY_KEY = ["name", "date"]

_VERSION_SERIES = Series(ties=("published_at", "update_id"))
_VERSION_TYPE = "struct<published_at:timestamp_ntz,update_id:bigint>"


def build_base_snapshot(
    prices: DataFrame, series: Series = DAILY_SERIES_SPEC
) -> DataFrame:
    """Build the initial merged table from the last delivered row per ticker and day."""
    deduplicated = last_per_day(series.rows_of(prices), series).select(
        *DAY_KEY, *BAR_COLUMNS
    )
    return deduplicated.withColumn("version", F.lit(None).cast(_VERSION_TYPE))


def get_latest_versions(updates: DataFrame) -> DataFrame:
    """Return the most recently published update per ticker and day, breaking ties by highest `update_id`."""
    versioned = _VERSION_SERIES.rows_of(updates).withColumn(
        "version", F.struct(*_VERSION_SERIES.ties).cast(_VERSION_TYPE)
    )
    return last_per_group(
        versioned, DAY_KEY, [*BAR_COLUMNS, "version"], _VERSION_SERIES
    )


def compute_price_upserts(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the updates that add or supersede a target row, with `status` 'inserted' or 'updated'.

    The status is relative to the original prices, so a day inserted by an earlier batch stays 'inserted'.
    """
    latest_updates = stage_for_join(get_latest_versions(updates))
    # An outer join can't broadcast its preserved side, so first semi-join the target down to the updated keys.
    target_versions = target.select(
        *DAY_KEY, F.struct("version", "status").alias("stored")
    )
    matched = target_versions.join(latest_updates.rows, DAY_KEY, "left_semi")
    is_insert = F.col("stored").isNull() | (F.col("stored.status") == "inserted")
    return (
        matched.join(latest_updates.stored, DAY_KEY, "right")
        .filter(
            F.col("stored.version").isNull()
            | (F.col("version") > F.col("stored.version"))
        )
        .withColumn("status", F.when(is_insert, "inserted").otherwise("updated"))
        .drop("stored")
    )


def _select_affected_history(target: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Select each updated ticker's target rows from its first updated day onward, plus the indicator lookback rows.

    The target table is scanned once.
    """
    first_update_dates = stage_for_join(
        latest_updates.groupBy("name").agg(F.min("date").alias("first_day"))
    ).rows
    history = materialize(
        target.select(*latest_updates.columns).join(first_update_dates, "name")
    )
    is_before_updates = F.col("date") < F.col("first_day")
    lookback = top_per_group(
        history.filter(is_before_updates), ["name"], [F.desc("date")], lookback_rows()
    )
    return (
        history.filter(~is_before_updates)
        .select(*latest_updates.columns)
        .union(lookback.select(*latest_updates.columns))
    )


def compute_indicator_upserts(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the merged rows affected by the updates, with `sma` and `rsi` recomputed.

    These are the updates not superseded by a target version (`is_update`) and the rows whose windows include one.
    Only the affected date range of each updated ticker is shuffled, and its size is bounded by the number of days.
    """
    latest_updates = get_latest_versions(updates)

    def tag_source(df: DataFrame, is_update: bool) -> DataFrame:
        return df.withColumn("is_update", F.lit(is_update))

    candidates = tag_source(
        _select_affected_history(target, latest_updates), False
    ).union(tag_source(latest_updates, True))
    # Deduplicate per ticker and day: keep the latest version, preferring the update on a tie.
    dedup_window = Window.partitionBy("name").orderBy(
        "date", F.asc_nulls_first("version"), "is_update"
    )
    is_latest = ~F.lead("date").over(dedup_window).eqNullSafe(F.col("date"))
    merged = candidates.withColumn("_wins", is_latest).filter("_wins").drop("_wins")

    window = Window.partitionBy(MERGED_SERIES_SPEC.key).orderBy(MERGED_SERIES_SPEC.time)
    is_affected = F.max("is_update").over(window.rowsBetween(-lookback_rows(), 0))
    return (
        with_indicators_over(merged, window)
        .withColumn("_reached", is_affected)
        .filter("_reached")
        .drop("_reached")
    )
