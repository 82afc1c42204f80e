"""Tests for indicators and labels with hand-computed expected values."""

import random
from datetime import date, timedelta
from math import inf, nan

import pytest

from pricetide.operators.indicators import (
    build_labelled_rows,
    with_indicators,
    with_moving_averages,
)
from pricetide.operators.signals import with_zone
from pricetide.sources.tables import create_small_dataframe
from tests.support import to_arrow_table


def prices(spark, closes_by_ticker, incomplete=()):
    rows = [
        {
            "name": name,
            "date": date(2024, 1, 1) + timedelta(day),
            **{
                "open": None if day in incomplete else 1.0,
                "high": 1.0,
                "low": 1.0,
                "close": close,
                "volume": 1,
            },
        }
        for name, closes in closes_by_ticker.items()
        for day, close in enumerate(closes)
    ]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(
        to_arrow_table(
            "daily_prices", [{**row, "row_id": i} for i, row in enumerate(rows)]
        )
    )


def test_indicators_with_short_periods(spark):
    expected_with_gap = ([10, 10, 11.5, 14], [0, 0, 0, 99.99999999])
    cases = {
        "MIX": (
            [10, 12, 11, 14, 14, 9],
            [10, 11, 11, 12.3333333333, 13, 12.3333333333],
            [0, 99.99999999, 66.6666666622, 74.9999999963, 99.9999999933, 0],
        ),
        "UP": ([1, 2, 3], [1, 1.5, 2], [0, 99.99999998, 99.99999999]),
        "DOWN": ([3, 2, 1], [3, 2.5, 2], [0, 0, 0]),
        "FLAT": ([5, 5, 5], [5, 5, 5], [0, 0, 0]),
        "NULL": ([10, None, 13, 15], *expected_with_gap),
        "NAN": ([10, nan, 13, 15], *expected_with_gap),
        "INF": ([10, -inf, 13, 15], *expected_with_gap),
        "ONE": ([7], [7], [0]),
    }
    prices_df = prices(spark, {name: closes for name, (closes, _, _) in cases.items()})
    rows = (
        with_indicators(prices_df, sma_period=3, rsi_period=2).orderBy("date").collect()
    )
    for name, (_, expected_sma, expected_rsi) in cases.items():
        assert [row.sma for row in rows if row.name == name] == pytest.approx(
            expected_sma, abs=1e-9
        ), name
        assert [row.rsi for row in rows if row.name == name] == pytest.approx(
            expected_rsi, abs=1e-9
        ), name


def test_default_windows_drop_old_rows_without_smoothing(spark):
    rows = (
        with_indicators(prices(spark, {"A": [30, *range(2, 26)]}))
        .orderBy("date")
        .collect()
    )
    expected = {
        2: (16, 0),
        14: (9.5714285714, 29.9999999990),
        15: (9.9333333333, 31.7073170721),
        16: (10.3125, 99.99999999),
        20: (11.95, 99.99999999),
        21: (11.5, 99.99999999),
    }
    for row_number, indicators in expected.items():
        assert (rows[row_number - 1].sma, rows[row_number - 1].rsi) == pytest.approx(
            indicators, abs=1e-9
        )


def test_incomplete_row_is_included_in_indicators_but_excluded_from_labels(spark):
    prices_df = prices(spark, {"A": [10, 20, 12, 13], "ONE": [7]}, incomplete=[1])
    first_row, third_row = build_labelled_rows(prices_df).orderBy("date").collect()
    assert (first_row.target, third_row.target) == (12, 13)
    assert (third_row.sma, third_row.rsi) == pytest.approx(
        (14, 55.5555555546), abs=1e-9
    )


def test_zone_thresholds_are_exclusive(spark):
    zones_df = with_zone(
        create_small_dataframe(
            spark, [(29.9,), (30.0,), (70.0,), (70.1,)], "rsi double"
        )
    )
    assert [row.zone for row in zones_df.collect()] == [
        "oversold",
        "neutral",
        "neutral",
        "overbought",
    ]


def test_moving_averages_are_unaffected_by_rows_outside_window(spark):
    rng = random.Random(1)
    closes = [
        1e15,
        *(None if rng.random() < 0.2 else rng.uniform(0.01, 1) for _ in range(300)),
    ]
    periods = (1, 2, 4, 5, 6, 24, 25, 26, 30, 124, 126, 400)
    rows = (
        with_moving_averages(prices(spark, {"A": closes}), periods)
        .orderBy("date")
        .collect()
    )
    for period in periods:
        for i, row in enumerate(rows):
            valid_closes = [
                close
                for close in closes[max(0, i + 1 - period) : i + 1]
                if close is not None
            ]
            assert row[f"sma_{period}"] == (
                pytest.approx(sum(valid_closes) / len(valid_closes), rel=1e-12)
                if valid_closes
                else None
            )


def test_period_must_be_positive(spark):
    prices_df = prices(spark, {"A": [1]})
    with pytest.raises(ValueError, match="at least 1"):
        with_indicators(prices_df, sma_period=0)
    with pytest.raises(ValueError, match="at least 1"):
        with_moving_averages(prices_df, [5, 0])
