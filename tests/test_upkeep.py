"""Tests for report refresh, indicator period search, quarantine replay, feed compaction and feature drift."""

from datetime import date
from itertools import product
from unittest.mock import patch

import numpy as np
import pytest

from pricetide.cli import main
from pricetide.jobs.compaction import CompactionError, FeedStore
from pricetide.jobs.refresh import ReportStore
from pricetide.ml.forecaster import Forecaster
from pricetide.plans import upkeep
from pricetide.plans.common_sql import (
    DAILY_SERIES,
    IS_COMPLETE,
    MERGED_INDICATORS,
    indicators_sql,
)
from pricetide.plans.deliveries import ENRICH_PRICES_JOB_SQL
from pricetide.schemas import FEATURES
from pricetide.sources.formats import write_parquet
from pricetide.sources.tables import read_table
from tests import brute_force
from tests.support import (
    Stopped,
    to_arrow_table,
    assert_same_rows,
    rows_of,
    run_sql,
    stop_before_marking,
    write_table,
)


def load_labelled_indicators(data_dir, indicators_relation: str):
    target_expr = "lead(close) OVER (PARTITION BY name ORDER BY place)"
    return brute_force.table(
        data_dir,
        f"SELECT *, {target_expr} AS target FROM {indicators_relation} WHERE {IS_COMPLETE}",
    )


@pytest.fixture(scope="module")
def final_figures(awkward_dir, awkward_records) -> list[tuple]:
    train = brute_force.load_labelled_prices(awkward_dir).query("not is_test")
    updated_tickers = {
        update["name"] for update in awkward_records["price_updates"] if update["date"]
    }
    metrics = []
    for ticker, ticker_rows in load_labelled_indicators(
        awkward_dir, MERGED_INDICATORS
    ).groupby("name"):
        if len(labelled := ticker_rows.dropna(subset="target")):
            mae = brute_force.mae(
                labelled, brute_force.predict_least_squares(train, labelled)
            )
            metrics.append(
                (
                    ticker,
                    len(labelled),
                    mae,
                    min(labelled["date"]),
                    max(labelled["date"]),
                    len(ticker_rows),
                    ticker in updated_tickers,
                )
            )
    return metrics


def test_refreshed_reports_match_full_recomputation(spark, awkward_dir, final_figures):
    assert_same_rows(upkeep.daily_refresh_job(spark, awkward_dir), final_figures, 1e-7)


def test_refresh_completes_interrupted_run_and_replaces_only_updated_tickers(
    spark, awkward_dir, awkward_records, final_figures, tmp_path
):
    def create_updates_df(records):
        return spark.createDataFrame(to_arrow_table("price_updates", records))

    store = ReportStore(spark, str(tmp_path))
    records = awkward_records["price_updates"]
    store.create(read_table(spark, awkward_dir, "daily_prices"))
    with stop_before_marking("predictions/changes"), pytest.raises(Stopped):
        store.refresh(create_updates_df(records[60:]))
    store.refresh(create_updates_df(records[:60]))
    assert_same_rows(store.figures(), final_figures, 1e-7)

    last_update = records[-1]
    store.refresh(
        create_updates_df(
            [
                {**last_update, "name": "NEW", "date": row["date"]}
                for row in records
                if row["name"] == "NEW"
            ]
        )
    )
    assert_same_rows(
        store.figures(), [row for row in final_figures if row[0] != "NEW"], 1e-7
    )
    latest_batch_dir = max((tmp_path / "enriched/changes").glob("batch_*"))
    assert rows_of(spark.read.parquet(str(latest_batch_dir)).select("name")) == [
        ("NEW",)
    ]
    (metrics,) = store.figures(["aaa", "NEW"]).collect()
    assert store.forecast_chart("aaa").count() == metrics.data_points
    assert store.indicator_chart(["aaa", "NEW"]).count() == metrics.indicator_points


def compute_period_errors(data_dir, sma_period: int, rsi_period: int) -> tuple:
    indicators_relation = indicators_sql(
        DAILY_SERIES, "date, row_id", sma_period=sma_period, rsi_period=rsi_period
    )
    labelled = brute_force.add_split_columns(
        load_labelled_indicators(data_dir, indicators_relation).dropna(subset="target")
    )
    train, *held_out = (
        labelled.query(predicate)
        for predicate in ("fold > 1", "fold == 1", "fold == 0")
    )
    errors = (
        brute_force.mae(split, brute_force.predict_least_squares(train, split))
        for split in held_out
    )
    return sma_period, rsi_period, len(train), *map(len, held_out), *errors


def test_period_search_selects_lowest_validation_error(spark, awkward_dir):
    scores = [
        compute_period_errors(awkward_dir, *periods)
        for periods in product((10, 20, 50), (7, 14, 28))
    ]
    best = min(scores, key=lambda score: score[5])
    assert_same_rows(
        upkeep.period_search_job(spark, awkward_dir),
        [(*score, score is best) for score in scores],
        1e-7,
    )


def test_period_search_saves_best_model_with_periods_and_enriched_rows(
    spark, awkward_dir, tmp_path
):
    path_args = [
        "--source",
        f"{awkward_dir}/daily_prices.parquet",
        "--output",
        str(tmp_path),
    ]
    main(["search-periods", *path_args, "--sma-periods", "3", "--rsi-periods", "4"])
    assert Forecaster.load(spark, str(tmp_path / "models")).periods == (3, 4)
    indicators_relation = indicators_sql(
        DAILY_SERIES, "date, row_id", sma_period=3, rsi_period=4
    )
    enriched_df = spark.read.parquet(str(tmp_path / "enriched.parquet")).select(
        "row_id", "sma", "rsi"
    )
    assert_same_rows(
        enriched_df,
        run_sql(
            awkward_dir,
            f"SELECT row_id, sma, rsi FROM {indicators_relation} WHERE {IS_COMPLETE}",
        ),
    )


DAY = date(2024, 1, 2)
# Synthetic CSV lines mapped to their expected replay results.
QUARANTINE_CASES = {
    '01/02/2024,$1.5,"1,200.25","$12,345",$.5,"1,000,000",A': (
        None,
        DAY,
        1.5,
        1200.25,
        12345.0,
        0.5,
        1_000_000,
        "A",
    ),
    "2024-01-02,$1,NA,,4,5,": (None, DAY, 1.0, None, None, 4.0, 5, None),
    "1/2/2024,1,2,3,4,5,A": ("bad_date",),
    "02/30/2024,1,2,3,4,5,A": ("bad_date",),
    "01/02/2024,1,2,3,4,$5,A": ("bad_number",),
    "2024-01-02,$-1,2,3,4,5,A": ("bad_number",),
    "2024-01-02,$1e3,2,3,4,5,A": ("bad_number",),
    '2024-01-02,"12,34",2,3,4,5,A': ("bad_number",),
    '2024-01-02,"+1,234",2,3,4,5,A': ("bad_number",),
    "2024-01-02,1,2,3,4,1,200,A": ("bad_shape",),
}


@pytest.fixture
def damaged_delivery(tmp_path):
    csv_lines = [
        "date,open,high,low,close,volume,name",
        "2024-01-02,1,2,3,4,5,A",
        *QUARANTINE_CASES,
    ]
    records = [
        {"line_id": n, "file_name": "a.csv", "line_no": n, "line_text": text}
        for n, text in enumerate(csv_lines, 1)
    ]
    write_table(tmp_path, "price_csv_lines", records)
    return tmp_path


def test_quarantine_replay_repairs_only_supported_formats(spark, damaged_delivery):
    expected = [
        (line_no, *outcome, *[None] * (8 - len(outcome)))
        for line_no, outcome in enumerate(QUARANTINE_CASES.values(), 3)
    ]
    assert_same_rows(
        upkeep.quarantine_replay_job(spark, str(damaged_delivery)), expected
    )


def test_compaction_reports_every_trading_day(spark, awkward_dir):
    report_df = upkeep.store_compaction_job(spark, awkward_dir)
    expected_sql = """
        SELECT coalesce(ts::DATE::VARCHAR, 'undated'), count(DISTINCT published_at::DATE), sum(copies)::BIGINT,
               count(*), count(DISTINCT name), avg(close) FILTER (isfinite(close)), 1
        FROM (SELECT *, count(*) AS copies FROM intraday_prices GROUP BY ALL) GROUP BY 1"""
    assert_same_rows(
        report_df.filter("size_bytes > 0").drop("size_bytes"),
        run_sql(awkward_dir, expected_sql),
    )


def test_readers_see_old_data_until_compacted_files_are_verified(
    spark, awkward_records, tmp_path
):
    bars = [
        bar
        for bar in awkward_records["intraday_prices"]
        if bar["published_at"].date() < date(2024, 3, 11)
    ]
    store = FeedStore(spark, str(tmp_path))
    initial_bars = bars[:-50] + bars[:5]
    store.append(spark.createDataFrame(to_arrow_table("intraday_prices", initial_bars)))

    def write_with_missing_bar(df, *args, **kwargs):
        write_parquet(df.filter(df["bar_id"] != bars[0]["bar_id"]), *args, **kwargs)

    with patch(
        "pricetide.jobs.compaction.write_parquet", write_with_missing_bar
    ), pytest.raises(CompactionError):
        store.compact()
    with stop_before_marking("compactions"), pytest.raises(Stopped):
        store.compact()
    assert store.read().count() == len(initial_bars)

    daily_stats = store.compact(target_file_bytes=8000).collect()
    assert max(day.file_count for day in daily_stats) > 1
    assert all(day.file_count <= 1 + 2 * day.size_bytes / 8000 for day in daily_stats)
    store.append(spark.createDataFrame(to_arrow_table("intraday_prices", bars[-60:])))
    store.compact()
    assert store.compact().isEmpty()
    deduplicated = to_arrow_table(
        "intraday_prices", {bar["bar_id"]: bar for bar in bars}.values()
    )
    assert sorted(map(repr, rows_of(store.read().drop("trading_day")))) == sorted(
        map(repr, rows_of(deduplicated))
    )


def test_feature_drift_matches_reference_within_tolerance(spark, data_root):
    data_dir = data_root / "sf0.01"
    datasets = (
        brute_force.load_labelled_prices(data_dir).query("not is_test"),
        brute_force.table(data_dir, ENRICH_PRICES_JOB_SQL),
    )
    drift_by_feature = {
        row.feature: row for row in upkeep.feature_drift(spark, str(data_dir)).collect()
    }
    assert drift_by_feature.keys() == set(FEATURES)
    for feature, (_, *metrics, ks_statistic) in drift_by_feature.items():
        baseline, current = (
            np.sort(
                dataset[feature].round(6)
                if feature in ("sma", "rsi")
                else dataset[feature]
            )
            for dataset in datasets
        )
        ecdfs = [
            np.searchsorted(sample, np.r_[baseline, current], side="right")
            / len(sample)
            for sample in (baseline, current)
        ]
        assert metrics == pytest.approx(
            [
                len(baseline),
                len(current),
                baseline[0],
                baseline[-1],
                sum(current < baseline[0]),
                sum(current > baseline[-1]),
            ]
        )
        assert ks_statistic == pytest.approx(
            np.abs(ecdfs[0] - ecdfs[1]).max(), abs=0.001
        )


@pytest.mark.parametrize(
    "query",
    [
        upkeep.feature_drift,
        upkeep.period_search_job,
        upkeep.daily_refresh_job,
        upkeep.store_compaction_job,
    ],
)
def test_empty_input_tables_return_no_rows(spark, tmp_path, query):
    for name in ("daily_prices", "price_updates", "price_csv_lines", "intraday_prices"):
        write_table(tmp_path, name, [])
    assert query(spark, str(tmp_path)).collect() == []
