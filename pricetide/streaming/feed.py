"""Streaming jobs for the live intraday feed, which may contain late and duplicate bars.

No job keeps per-ticker state in a `groupBy(name)` callback, which would send all bars of a skewed ticker to one task.
State is either an aggregate that supports partial aggregation, or a table of a few bars per ticker that is unioned
with the next micro-batch and processed by the same operators as in batch jobs.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetide.functions.numbers import epoch_micros
from pricetide.functions.signals import RSI_PERIOD
from pricetide.functions.totals import price_aggregates
from pricetide.operators.bars import as_partial_bars, finalize_bars, merge_bars
from pricetide.operators.indicators import with_indicators_over, lookback_rows
from pricetide.operators.ordering import top_per_group
from pricetide.operators.segments import segment_series
from pricetide.operators.series import INTRADAY_SERIES_SPEC
from pricetide.operators.signals import with_zone_entries_over
from pricetide.sources.batched import AppendTable, KeyedTable, CompactingTable
from pricetide.sources.files import join_path
from pricetide.sources.scratch import materialize, materialize_with_metrics
from pricetide.streaming.job import StreamJob

ALLOWED_DELAY = "10 minutes"

_CLOSE_COLUMNS = ("name", "ts", "bar_id", "close")
_MIN_TIMESTAMP = -(2**63)


def _publication_deadline() -> Column:
    """Return the latest publication timestamp at which a bar is still on time."""
    return F.col("ts") + F.expr(f"INTERVAL {ALLOWED_DELAY}")


def _latest_bars(bars_df: DataFrame, count: int) -> DataFrame:
    return top_per_group(
        bars_df, ["name"], [F.desc(name) for name in INTRADAY_SERIES_SPEC.order], count
    )


class TickerSummary(StreamJob):
    """Maintain each ticker's bar count, mean close, total volume and latest timestamp. Input may be in any order.

    Duplicates can arrive arbitrarily late, so every bar ID is retained in the state store.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.summary = KeyedTable(spark, join_path(output, "summary"), ["name"])

    def with_state(self, stream: DataFrame) -> DataFrame:
        valid_df = stream.filter(F.col("name").isNotNull()).select(
            "bar_id", "name", "ts", "close", "volume"
        )
        per_ticker = valid_df.dropDuplicates(["bar_id"]).groupBy("name")
        return per_ticker.agg(
            F.count("*").alias("bar_count"),
            *price_aggregates(),
            F.max("ts").alias("last_ts"),
        )

    def apply(self, rows: DataFrame, batch: int) -> None:
        self.summary.upsert(rows, batch)

    def result(self) -> DataFrame:
        return self.summary.read()


class HourlyBars(StreamJob):
    """Aggregate a publication-ordered feed into hourly bars by event time. Bars past their deadline go to `late`.

    Each hour is written on its first bar and upserted afterwards, so the final hours need no end-of-stream signal.

    Duplicates share a publication time, so deduplication only needs the last few minutes of IDs, kept in `recent`. A
    bar that arrives outside that window can't be distinguished from a duplicate. It is also written to `late`, flagged
    `out_of_order`, whereas a watermark would silently drop it.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.hours = KeyedTable(
            spark, join_path(output, "hours"), ["name", "hour_start"]
        )
        self.late = CompactingTable(spark, join_path(output, "late"))
        self.recent = AppendTable(spark, join_path(output, "recent"))

    def apply(self, rows: DataFrame, batch: int) -> None:
        new_bars_df, in_dedup_window = self._first_arrivals(rows, batch)
        is_on_time = in_dedup_window & (
            F.col("published_at") <= _publication_deadline()
        )
        self.late.add(
            new_bars_df.filter(~is_on_time).withColumn(
                "out_of_order", ~in_dedup_window
            ),
            batch,
        )

        hour_start = F.timestamp_add(
            "HOUR", F.hour("ts"), F.col("ts").cast("date").cast("timestamp_ntz")
        )
        hourly_df = merge_bars(
            as_partial_bars(new_bars_df.filter(is_on_time), "hour_start", hour_start),
            "hour_start",
        )
        if batch > 0:
            hourly_df, metrics = materialize_with_metrics(
                hourly_df, first=F.min("hour_start").cast("string")
            )
            existing_df = self.hours.read(
                batch,
                where_key=F.col("hour_start")
                >= F.lit(metrics["first"]).cast("timestamp_ntz"),
            )
            hourly_df = merge_bars(
                hourly_df.unionByName(
                    existing_df.join(hourly_df, self.hours.keys, "left_semi")
                ),
                "hour_start",
            )
        self.hours.upsert(hourly_df, batch)

    def _first_arrivals(self, rows: DataFrame, batch: int) -> tuple[DataFrame, Column]:
        """Return the deduplicated batch and a predicate for bars within the deduplication window. Updates `recent`."""
        new_bars_df = rows.filter(INTRADAY_SERIES_SPEC.contains()).distinct()
        seen_ids_df = new_bars_df.select("bar_id", "published_at").limit(0)
        feed_time = _MIN_TIMESTAMP
        if (previous_batch := self.recent.last_batch(before=batch)) >= 0:
            seen_ids_df = self.recent.read([previous_batch])
            feed_time = self.recent.facts(previous_batch)["feed_time"]
        max_feed_time = F.greatest(
            F.max(epoch_micros(F.col("published_at"))), F.lit(feed_time)
        )
        new_bars_df, metrics = materialize_with_metrics(
            new_bars_df.join(seen_ids_df, "bar_id", "left_anti"),
            feed_time=max_feed_time,
        )
        expires_at = epoch_micros(
            F.col("published_at") + F.expr(f"INTERVAL {ALLOWED_DELAY}")
        )
        all_ids_df = seen_ids_df.union(new_bars_df.select(*seen_ids_df.columns))
        self.recent.append(
            all_ids_df.filter(expires_at >= metrics["feed_time"]), batch, **metrics
        )
        return new_bars_df, expires_at >= feed_time

    def result(self) -> DataFrame:
        return finalize_bars(self.hours.read(), "hour_start")


class LatestIndicators(StreamJob):
    """Maintain each ticker's latest bar with its `sma` and `rsi`. Input may be in any order.

    The indicators depend only on the bars in the lookback window, so each ticker's row stores just those in `recent`.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.latest = KeyedTable(spark, join_path(output, "latest"), ["name"])

    def apply(self, rows: DataFrame, batch: int) -> None:
        window_size = lookback_rows() + 1
        bars_df = _latest_bars(
            INTRADAY_SERIES_SPEC.rows_of(rows).select(*_CLOSE_COLUMNS).distinct(),
            window_size,
        )
        if batch > 0:
            new_bars_df = materialize(bars_df.select(*_CLOSE_COLUMNS))
            history_df = (
                self.latest.read(batch)
                .join(new_bars_df, "name", "left_semi")
                .select("name", F.inline("recent"))
            )
            bars_df = _latest_bars(
                new_bars_df.unionByName(history_df).distinct(), window_size
            )

        window = Window.partitionBy("name").orderBy(*INTRADAY_SERIES_SPEC.order)
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        recent_bars = F.collect_list(F.struct("ts", "bar_id", "close")).over(
            unbounded_window
        )
        latest_df = (
            with_indicators_over(bars_df, window)
            .withColumn("recent", recent_bars)
            .filter(F.col("position") == 1)
        )
        self.latest.upsert(latest_df.drop("position"), batch)

    def result(self) -> DataFrame:
        return self.latest.read().select("name", "bar_id", "ts", "close", "sma", "rsi")


class RsiAlerts(StreamJob):
    """Emit an alert each time a ticker becomes overbought or oversold. Input must be in publication order.

    Alerts can't be retracted, and a bar's RSI can change until its deadline because earlier bars may still arrive.
    Each bar is therefore buffered in `held` until the feed passes its deadline. Call `flush` when the feed ends.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.alerts = CompactingTable(spark, join_path(output, "alerts"))
        self.held = AppendTable(spark, join_path(output, "held"))

    def apply(self, rows: DataFrame, batch: int) -> None:
        feed_time = rows.agg(F.max(epoch_micros(F.col("published_at")))).collect()[0][0]
        on_time_df = INTRADAY_SERIES_SPEC.rows_of(rows).filter(
            F.col("published_at") <= _publication_deadline()
        )
        # Micro-batches use even step numbers, reserving the odd ones for a flush after any batch.
        self._advance(
            on_time_df.select(*_CLOSE_COLUMNS, F.lit(False).alias("settled")),
            is_due=(
                F.lit(False)
                if feed_time is None
                else epoch_micros(_publication_deadline()) < feed_time
            ),
            step=2 * batch,
        )

    def flush(self) -> None:
        """Emit pending alerts for all buffered bars. The streaming query must be stopped first."""
        last_step = self.held.last_batch()
        if last_step % 2 == 0:
            self._advance(
                self.held.read([last_step]).limit(0),
                is_due=F.lit(True),
                step=last_step + 1,
            )

    def _advance(self, bars_df: DataFrame, is_due: Column, step: int) -> None:
        if (previous_step := self.held.last_batch(before=step)) >= 0:
            bars_df = bars_df.unionByName(self.held.read([previous_step]))
        # Each bar is compared with the previous one, whose RSI needs RSI_PERIOD + 1 closes for RSI_PERIOD changes.
        lookback = RSI_PERIOD + 1
        segments = segment_series(
            bars_df, INTRADAY_SERIES_SPEC, before=lookback, after=lookback
        )
        is_final = F.col("settled") | is_due
        flag_columns = {
            "alerts": F.col("enters") & is_due & ~F.col("settled"),
            "is_held": ~(
                is_final & F.lead(is_final, lookback, False).over(segments.window())
            ),
            "settles": is_final,
        }
        flagged_df = segments.finish(
            with_zone_entries_over(segments.rows, segments.window()).withColumns(
                flag_columns
            )
        )
        output_df = materialize(
            flagged_df.filter("alerts OR is_held").select(
                *_CLOSE_COLUMNS, "rsi", "zone", *flag_columns
            )
        )
        self.alerts.add(
            output_df.filter("alerts").select("bar_id", "name", "ts", "rsi", "zone"),
            step,
        )
        self.held.append(
            output_df.filter("is_held").select(
                *_CLOSE_COLUMNS, F.col("settles").alias("settled")
            ),
            step,
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
