"""Test that each streaming job matches its batch result across micro-batches, restarts and mid-batch failures."""

import random
from datetime import datetime, timedelta
from itertools import islice
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pricetide.ml.forecaster import Forecaster, examples
from pricetide.ml.linear import LeastSquaresEstimator
from pricetide.plans import streams
from pricetide.plans.common_sql import BAR_SERIES
from pricetide.schemas import TABLE_SCHEMAS
from pricetide.sources.lines import stream_text
from pricetide.sources.tables import read_table, stream_parquet
from pricetide.streaming.feed import (
    HourlyBars,
    LatestIndicators,
    RsiAlerts,
    TickerSummary,
)
from pricetide.streaming.ingest import CsvIngest
from pricetide.streaming.monitoring import ForecastErrors
from pricetide.streaming.updates import EnrichedUpsert, LiveForecasts
from tests import brute_force
from tests.awkward_market import FIRST_BAR_TS, write_csv_files
from tests.support import (
    to_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    rows_of,
    run_sql,
    settings,
    stop_before_marking,
)


def split_into_three_batches(
    records: list[dict], shuffle: bool = False
) -> list[list[dict]]:
    records = random.Random(5).sample(records, len(records)) if shuffle else records
    batch_size = len(records) // 3 + 1
    return [
        records[start : start + batch_size]
        for start in range(0, len(records), batch_size)
    ]


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes each batch to the landing directory and processes it with a new job instance.

    If `fail_at` names an output table, the second batch fails before committing to that table and is then retried.
    """
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run_batches(
        job_class,
        table_name: str,
        batches: list[list[dict]],
        fail_at: str | None,
        *job_args,
    ):
        for batch_index, batch in enumerate(
            batches, start=len(list(landing_dir.iterdir()))
        ):
            pq.write_table(
                to_arrow_table(table_name, batch),
                landing_dir / f"{batch_index}.parquet",
            )
            job = job_class(spark, str(tmp_path / "out"), *job_args)
            stream_df = stream_parquet(
                spark, str(landing_dir), TABLE_SCHEMAS[table_name]
            )
            if batch_index == 1 and fail_at:
                with stop_before_marking(f"/out/{fail_at}/"), pytest.raises(
                    StreamingQueryException, match="Stopped"
                ):
                    job.catch_up(stream_df)
            job.catch_up(stream_df)
        return job

    return run_batches


def test_ticker_summary(deliver, awkward_records, awkward_dir):
    job = deliver(
        TickerSummary,
        "intraday_prices",
        split_into_three_batches(awkward_records["intraday_prices"], shuffle=True),
        "summary",
    )
    assert_matches_sql(job.result(), awkward_dir, streams.STREAM_TICKER_SUMMARY_SQL)


def test_latest_indicators(deliver, awkward_records, awkward_dir):
    batches = split_into_three_batches(awkward_records["intraday_prices"], shuffle=True)
    job = deliver(LatestIndicators, "intraday_prices", batches, "latest")
    assert_matches_sql(job.result(), awkward_dir, streams.STREAM_LATEST_INDICATORS_SQL)


@pytest.fixture
def feed_in_order(awkward_records):
    """Return three ordered batches, the first two ending with a duplicate of the next batch's first bar."""
    first, second, third = split_into_three_batches(awkward_records["intraday_prices"])
    return [first + second[:1], second + third[:1], third]


def test_hourly_bars(deliver, feed_in_order, awkward_dir):
    job = deliver(HourlyBars, "intraday_prices", [*feed_in_order, []], "hours")
    assert_matches_sql(job.result(), awkward_dir, streams.STREAM_HOURLY_BARS_SQL)
    late_bars_sql = (
        f"SELECT bar_id FROM {BAR_SERIES} WHERE published_at > ts + INTERVAL 10 MINUTE"
    )
    assert_matches_sql(job.late.read().select("bar_id"), awkward_dir, late_bars_sql)


def test_hourly_bars_retains_bars_in_session_time_zone_dst_gap(spark, deliver):
    timestamps = [
        datetime(2024, 3, 10, hour, minute)
        for hour, minute in ((2, 55), (3, 0), (3, 5))
    ]
    batches = [
        [{"bar_id": bar_id, "name": "A", "ts": ts, "published_at": ts}]
        for bar_id, ts in enumerate(timestamps)
    ]
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        hourly_df = (
            deliver(HourlyBars, "intraday_prices", batches, None)
            .result()
            .select("hour_start", "bar_count")
        )
        assert_same_rows(
            hourly_df, [(datetime(2024, 3, 10, 2), 1), (datetime(2024, 3, 10, 3), 2)]
        )


@pytest.mark.parametrize("sizes", [(3,), (2, 1), (1, 2)])
def test_hourly_volume_is_null_on_int64_overflow_regardless_of_batching(deliver, sizes):
    base_bar = {"name": "A", "ts": FIRST_BAR_TS, "published_at": FIRST_BAR_TS}
    bars = (
        {**base_bar, "bar_id": bar_id, "volume": volume}
        for bar_id, volume in enumerate((2**63 - 1, 5, 7))
    )
    job = deliver(
        HourlyBars,
        "intraday_prices",
        [list(islice(bars, size)) for size in sizes],
        None,
    )
    assert rows_of(job.result().select("volume", "bar_count")) == [(None, 3)]


def test_out_of_order_bar_behind_watermark_is_routed_to_late_table(deliver):
    def bar(minute: int) -> dict:
        ts = FIRST_BAR_TS + timedelta(minutes=minute)
        return {"bar_id": minute, "name": "A", "ts": ts, "published_at": ts}

    job = deliver(
        HourlyBars,
        "intraday_prices",
        [[bar(30)], [bar(19), bar(20), bar(30)]],
        "recent",
    )
    assert rows_of(job.result().select("bar_count")) == [(2,)]
    assert rows_of(job.late.read().select("bar_id", "out_of_order")) == [(19, True)]


def test_rsi_alerts(deliver, feed_in_order, awkward_dir):
    job = deliver(RsiAlerts, "intraday_prices", feed_in_order, "held")
    job.flush()
    job.flush()
    assert_matches_sql(job.result(), awkward_dir, streams.STREAM_RSI_ALERTS_SQL)


def test_rsi_alert_is_emitted_only_after_watermark_passes(deliver):
    def bar(bar_id: int, minute: int, close: float, published: int) -> dict:
        ts, published_at = (
            FIRST_BAR_TS + timedelta(minutes=offset) for offset in (minute, published)
        )
        return {
            "bar_id": bar_id,
            "name": "A",
            "ts": ts,
            "close": close,
            "published_at": published_at,
        }

    def get_alerts_after(*bars: dict) -> list[tuple]:
        return rows_of(
            deliver(RsiAlerts, "intraday_prices", [list(bars)], None)
            .result()
            .select("bar_id", "zone")
        )

    # Bar 3 appears to be the first price increase, but bar 2 arrives at the allowed lateness limit and sorts before it.
    assert (
        get_alerts_after(bar(1, 0, 10.0, published=0), bar(3, 1, 12.0, published=11))
        == []
    )
    assert get_alerts_after(
        bar(2, 1, 11.0, published=11), bar(4, 12, 1.0, published=12)
    ) == [(2, "overbought")]


def test_forecast_errors(deliver, awkward_records, awkward_dir):
    job = deliver(
        ForecastErrors,
        "past_predictions",
        split_into_three_batches(awkward_records["past_predictions"]),
        "errors",
    )
    assert_matches_sql(job.result(), awkward_dir, streams.STREAM_FORECAST_ERRORS_SQL)


def test_enriched_upsert(spark, deliver, awkward_records, awkward_dir):
    batches = split_into_three_batches(awkward_records["price_updates"], shuffle=True)
    job = deliver(
        EnrichedUpsert,
        "price_updates",
        batches,
        "indicators",
        read_table(spark, awkward_dir, "daily_prices"),
    )
    assert_matches_sql(job.result(), awkward_dir, streams.STREAM_ENRICHED_UPSERT_SQL)


def test_live_forecasts(spark, deliver, awkward_records, awkward_dir, tmp_path):
    prices_df = read_table(spark, awkward_dir, "daily_prices")
    models_dir = str(tmp_path / "models")
    Forecaster.train(
        examples(prices_df), {"Linear Regression": LeastSquaresEstimator()}
    ).save(spark, models_dir)
    *updates, retraction = awkward_records["price_updates"]

    job = deliver(
        LiveForecasts,
        "price_updates",
        [updates[:70], updates[70:]],
        "forecasts",
        prices_df,
        models_dir,
    )
    assert ("BRIEF",) in rows_of(job.result().select("name"))
    job = deliver(
        LiveForecasts, "price_updates", [[retraction]], None, prices_df, models_dir
    )

    labelled_pdf = brute_force.load_labelled_prices(awkward_dir)
    latest_pdf = brute_force.table(
        awkward_dir,
        f"""FROM ({streams.STREAM_ENRICHED_UPSERT_SQL})
            WHERE name IN (SELECT name FROM price_updates WHERE date IS NOT NULL)
            QUALIFY date = max(date) OVER (PARTITION BY name)""",
    )
    assert "BRIEF" not in set(latest_pdf["name"])
    predictions = brute_force.predict_least_squares(
        labelled_pdf[~labelled_pdf["is_test"]], latest_pdf
    )
    expected = list(
        zip(
            latest_pdf["name"],
            latest_pdf["date"],
            latest_pdf["close"],
            predictions,
            strict=True,
        )
    )
    assert_same_rows(job.result(), expected, 1e-7)
    assert_same_rows(streams.stream_scoring(spark, awkward_dir), expected, 1e-7)


def test_csv_ingest_of_real_files(spark, awkward_records, awkward_dir, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run_ingest():
        job = CsvIngest(spark, str(tmp_path / "out"))
        job.catch_up(stream_text(spark, str(landing_dir)))
        return job.result()

    lines = awkward_records["price_csv_lines"]
    write_csv_files(
        [line for line in lines if line["file_name"] > "prices_2"], landing_dir
    )
    run_ingest()
    write_csv_files(
        [line for line in lines if line["file_name"] < "prices_2"], landing_dir
    )
    with stop_before_marking("/quarantine/"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run_ingest()
    actual = [
        (Path(file_path).name, *metrics)
        for file_path, *metrics in rows_of(run_ingest())
    ]
    assert_same_rows(actual, run_sql(awkward_dir, streams.STREAM_CSV_INGEST_SQL))
