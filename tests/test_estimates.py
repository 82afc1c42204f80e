"""Tests that sketch estimates stay within their error bounds."""

from datetime import date, timedelta
from math import ceil, floor

import pytest

from pricetide.operators import sketches
from pricetide.plans import estimates
from pricetide.plans.common_sql import BARS, MODEL_ERRORS
from tests.support import assert_matches_sql, rows_of, run_sql


@pytest.fixture(params=["awkward", "sf0.1"])
def folder(request, awkward_dir, data_root) -> str:
    return awkward_dir if request.param == "awkward" else str(data_root / request.param)


def is_near_quantile(
    estimate: float, sorted_values: list[float], probability: float, rank_error: float
) -> bool:
    count = len(sorted_values)
    min_rank = max(1, floor((probability - rank_error) * count))
    max_rank = min(count, ceil((probability + rank_error) * count + 1))
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def query_sorted_groups(data_dir: str, sql: str) -> dict[tuple, list[float]]:
    return {
        tuple(group): sorted(values)
        for *group, values in rows_of(run_sql(data_dir, sql))
    }


def test_error_quantiles_are_within_rank_error(spark, folder):
    errors = query_sorted_groups(
        folder,
        f"SELECT model, is_test, list(abs(miss)) FROM {MODEL_ERRORS} WHERE is_test IS NOT NULL GROUP BY ALL",
    )
    actual = rows_of(estimates.approx_error_quantiles(spark, folder))
    assert sorted(row[:3] for row in actual) == [
        (*group, p) for group in sorted(errors) for p in (50, 90, 99)
    ]
    for model, is_test, percentile, count, estimate in actual:
        assert count == len(errors[model, is_test])
        assert is_near_quantile(
            estimate, errors[model, is_test], percentile / 100, 0.001
        )


def test_price_quantiles_are_within_rank_error(spark, folder):
    values_by_group = query_sorted_groups(
        folder,
        f"""SELECT name, measure, list(value)
            FROM (UNPIVOT (SELECT name, close, volume::DOUBLE AS volume FROM {BARS}) ON close, volume
                  INTO NAME measure VALUE value)
            WHERE name IS NOT NULL GROUP BY ALL""",
    )
    actual = rows_of(estimates.approx_price_quantiles(spark, folder))
    assert sorted(row[:3] for row in actual) == sorted(
        (*group, len(values)) for group, values in values_by_group.items()
    )
    for ticker, measure, _, *quantiles in actual:
        for probability, estimate in zip((0.01, 0.5, 0.99), quantiles, strict=True):
            assert is_near_quantile(
                estimate, values_by_group[ticker, measure], probability, 0.002
            )


def test_ticker_count_is_exact_at_low_cardinality(spark, awkward_dir):
    exact_sql = """
        WITH days AS (
            SELECT DISTINCT ts::DATE AS date, name FROM intraday_prices WHERE name IS NOT NULL AND ts IS NOT NULL)
        SELECT date, count(*) AS day_tickers,
               (SELECT count(DISTINCT name) FROM days w WHERE d.date - w.date BETWEEN 0 AND 6) AS week_tickers
        FROM days d GROUP BY date"""
    assert_matches_sql(
        estimates.approx_ticker_count(spark, awkward_dir), awkward_dir, exact_sql
    )


def test_ticker_count_is_within_tolerance_at_high_cardinality(spark):
    # Every other day has 20,000 tickers, half of them new.
    bars_df = spark.range(120_000).selectExpr(
        "timestamp_ntz '2024-03-01 12:00' + make_dt_interval(int(id div 20000) * 2) AS ts",
        "string(id % 20000 + id div 20000 * 10000) AS name",
    )
    counts = sorted(
        rows_of(sketches.ticker_counts(sketches.daily_ticker_sketches(bars_df)))
    )
    assert [day for day, _, _ in counts] == [
        date(2024, 3, 1) + timedelta(2 * i) for i in range(6)
    ]
    for i, (_, day_tickers, week_tickers) in enumerate(counts):
        assert (day_tickers, week_tickers) == pytest.approx(
            (20_000, 20_000 + 10_000 * min(i, 3)), rel=0.05
        )


def test_busiest_tickers_are_exact_at_low_cardinality(spark, awkward_dir):
    exact_sql = """
        SELECT name, count(*) AS estimated_rows, sum(count(*)) OVER ()::BIGINT AS total_rows
        FROM intraday_prices WHERE name IS NOT NULL GROUP BY name QUALIFY estimated_rows >= total_rows / 100"""
    assert_matches_sql(
        estimates.approx_busiest_tickers(spark, awkward_dir), awkward_dir, exact_sql
    )


def test_finds_busiest_tickers_when_cardinality_exceeds_sketch_capacity(spark):
    bars_df = spark.range(300_000).selectExpr(
        """CASE WHEN id % 1000 < 300 THEN 'hot' WHEN id % 1000 < 310 THEN 'just enough'
                WHEN id % 1000 < 318 THEN 'too few' ELSE string(id) END AS name"""
    )
    actual = {
        ticker: estimate
        for ticker, estimate, _ in rows_of(sketches.busiest_tickers(bars_df))
    }
    assert actual == pytest.approx({"hot": 90_000, "just enough": 3_000}, abs=300)
