"""Query tests on small tables with hand-computed expected results."""

from datetime import date, datetime, timedelta
from math import log, nan

import pytest

from pricetide.plans.catalog import all_queries
from pricetide.schemas import PRICE_COLUMNS
from tests.support import assert_same_rows, write_table


def make_date(day: int) -> date:
    return date(2024, 1, day)


def make_timestamp(minute_offset: int) -> datetime:
    return datetime(2024, 1, 2, 10) + timedelta(minutes=minute_offset)


def make_bar(close: float | None, **overrides) -> dict:
    return {
        "name": "A",
        **dict.fromkeys(PRICE_COLUMNS, close),
        "volume": 1,
        **overrides,
    }


def make_daily_bars(
    *closes: float | None, name: str = "A", first_id: int = 1
) -> list[dict]:
    return [
        make_bar(close, name=name, row_id=first_id + i, date=make_date(1 + i))
        for i, close in enumerate(closes)
    ]


def make_intraday_bars(*closes: float | None) -> list[dict]:
    return [
        make_bar(close, bar_id=i, ts=make_timestamp(i), published_at=make_timestamp(i))
        for i, close in enumerate(closes, start=1)
    ]


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(
        query_name: str, expected: list[tuple], **tables: list[dict]
    ) -> None:
        for name, records in tables.items():
            write_table(tmp_path, name, records)
        assert_same_rows(
            all_queries()[query_name].run(spark, str(tmp_path)),
            expected,
            tolerance=1e-6,
        )

    return assert_query_result


def test_sma_crossovers(check):
    expected = [
        (2, "A", make_date(2), 12.0, 11.0, "up"),
        (4, "A", make_date(4), 8.0, 10.0, "down"),
        (6, "A", make_date(6), 15.0, 11.0, "up"),
    ]
    check(
        "sma_crossovers",
        expected,
        daily_prices=make_daily_bars(10, 12, None, 8, 10, 15),
    )


def test_uptrend_streaks(check):
    bars = make_intraday_bars(10, 14, 13, None, 20)
    expected = [
        (2, "A", make_timestamp(2), make_timestamp(3), 2, 14.0, False),
        (5, "A", make_timestamp(5), make_timestamp(5), 1, 20.0, True),
    ]
    check("uptrend_streaks", expected, intraday_prices=bars + bars[1:2])


def test_rsi_zone_episodes(check):
    # The daily RSI values are 0, 0, 100, 80, 50, 25.
    expected = [
        (1, "A", "oversold", make_date(1), make_date(2), 2, 0.0),
        (3, "A", "overbought", make_date(3), make_date(4), 2, 100.0),
        (6, "A", "oversold", make_date(6), make_date(6), 1, 25.0),
    ]
    check(
        "rsi_zone_episodes",
        expected,
        daily_prices=make_daily_bars(20, 20, 24, 23, 20, 12),
    )


def test_market_breadth(check):
    prices = (
        make_daily_bars(10, 12)
        + make_daily_bars(10, 8, name="B", first_id=10)
        + make_daily_bars(5, None, name="C", first_id=20)
    )
    check(
        "market_breadth",
        [(make_date(1), 3, 0, 0.0, 0, 3, 0.0), (make_date(2), 2, 1, 0.5, 1, 1, 50.0)],
        daily_prices=prices,
    )


def test_daily_top_movers(check):
    closes = {
        "B": (10, 11),
        "A": (20, 22),
        "C": (10, 15),
        "D": (10, 0, 5),
        "E": (10, 10),
    }
    prices = [
        row
        for i, name in enumerate(closes)
        for row in make_daily_bars(*closes[name], name=name, first_id=10 * i)
    ]
    expected = [
        (make_date(2), "gain", 1, "C", 15.0, 0.5),
        (make_date(2), "gain", 2, "A", 22.0, 0.1),
        (make_date(2), "gain", 3, "B", 11.0, 0.1),
        (make_date(3), "loss", 1, "D", 5.0, -0.5),
    ]
    check("daily_top_movers", expected, daily_prices=prices)


def test_indicators_at_request(check):
    lookup_keys = [
        ("A", make_timestamp(0)),
        ("A", make_timestamp(2)),
        ("A", make_timestamp(50)),
        ("a", make_timestamp(2)),
        ("A", None),
    ]
    requests = [
        {"request_id": i, "name": name, "requested_at": ts}
        for i, (name, ts) in enumerate(lookup_keys)
    ]
    expected = [
        (1, 2, make_timestamp(2), 13.0, 11.5, 100.0),
        (2, 3, make_timestamp(3), 12.0, 35 / 3, 75.0),
    ]
    expected += [(request_id, None, None, None, None, None) for request_id in (0, 3, 4)]
    check(
        "indicators_at_request",
        expected,
        ticker_requests=requests,
        intraday_prices=make_intraday_bars(10, 13, 12),
    )


def test_return_outliers(check):
    # A single outlier among n equal returns has a z-score of sqrt(n). The 100% return masks the 1% return until it is removed.
    closes = [100] * 10 + [200] * 10 + [202] * 10
    check(
        "return_outliers",
        [(11, "A", make_date(11), 1.0, 1), (21, "A", make_date(21), 0.01, 2)],
        daily_prices=make_daily_bars(*closes),
    )


def test_price_quality_report(check):
    prices = [
        make_bar(10, row_id=1, date=make_date(2)),
        make_bar(10, row_id=2, date=make_date(2)),
        make_bar(10, row_id=3, date=make_date(1), low=11),
        make_bar(nan, row_id=4, date=make_date(1)),
        make_bar(0, row_id=5),
        make_bar(10, row_id=6, name=None),
    ]
    check("price_quality_report", [("A", 5, 1, 2, 1, 2, 1, 2)], daily_prices=prices)


def test_trading_gaps(check):
    prices = [
        make_bar(None if day == 9 else 1, row_id=day, date=make_date(day))
        for day in (1, 6, 9, 12, 13)
    ]
    check("trading_gaps", [("A", make_date(6), make_date(12), 6)], daily_prices=prices)


def test_enriched_prices(spark, tmp_path):
    prices = make_daily_bars(10, 13, 12)
    prices[1]["volume"] = None
    write_table(tmp_path, "daily_prices", prices)
    enriched_df = all_queries()["enriched_prices"].run(spark, str(tmp_path))
    assert_same_rows(
        enriched_df.select("row_id", "sma", "rsi"),
        [(1, 10.0, 0.0), (3, 35 / 3, 75.0)],
        tolerance=1e-6,
    )


def test_trend_following_returns(check):
    check(
        "trend_following_returns",
        [("A", 3, 1, log(5 / 20), log(40 / 10))],
        daily_prices=make_daily_bars(10, 20, 5, 40),
    )


def test_price_band_errors(check):
    cases = [
        (4, 5, 7, True),
        (5, 3, 4, True),
        (50, 60, 55, True),
        (50, 0, 99, False),
        (0, 1, 2, True),
    ]
    columns = ("close", "target", "linear_regression_pred", "is_test")
    predictions = [
        {"row_id": i, **dict(zip(columns, case, strict=True))}
        for i, case in enumerate(cases)
    ]
    expected = [
        ("Linear Regression", 0.0, 2, 1.5, 1.5, 1 / 3),
        ("Linear Regression", 20.0, 1, 5.0, 10.0, 0.1),
    ]
    check("price_band_errors", expected, past_predictions=predictions)


def test_total_volume_is_null_only_if_final_sum_overflows(check):
    volumes = {"A": (2**63 - 1, 5, -7), "B": (2**63 - 1, 5)}
    prices = [
        make_bar(1, name=name, volume=volume)
        for name in volumes
        for volume in volumes[name]
    ]
    expected = [("A", 3, 1.0, 2**63 - 3, None, None), ("B", 2, 1.0, None, None, None)]
    check("ticker_summary", expected, daily_prices=prices)


@pytest.fixture
def split_market() -> dict[str, list[dict]]:
    """Ticker A halves on day 11 after a halt, triples on day 21 and rises 10% on day 26. B has too few rows to flag outliers."""
    closes = [100] * 10 + [50] * 10 + [150] * 5 + [165] * 5
    prices = [
        row for row in make_daily_bars(*closes) if row["date"] != make_date(10)
    ] + make_daily_bars(8, 4, name="B", first_id=41)
    split_events = [
        ("A", 10, 4.0),
        ("A", 11, 3.0),
        ("A", 11, 0.5),
        ("A", 15, 2.0),
        ("A", 21, 2.0),
        ("A", 26, 0.9),
        ("A", 26, None),
        ("A", 1, 2.0),
        ("A", 31, 2.0),
        ("B", 2, 2.0),
        ("B", 1, nan),
    ]
    splits = [
        {"split_id": i, "name": name, "date": make_date(day), "ratio": ratio}
        for i, (name, day, ratio) in enumerate(split_events)
    ]
    return {"daily_prices": [*prices, make_bar(7, row_id=50)], "stock_splits": splits}


def test_split_reconciliation(check, split_market):
    expected = [
        (0, 11, "A", make_date(10), 4.0, -0.5, "found"),
        (2, 11, "A", make_date(11), 0.5, -0.5, "found"),
        (3, 15, "A", make_date(15), 2.0, 0.0, "adjusted"),
        (4, 21, "A", make_date(21), 2.0, 2.0, "conflict"),
        (7, 1, "A", make_date(1), 2.0, None, "uncovered"),
        (8, None, "A", make_date(31), 2.0, None, "uncovered"),
        (9, 42, "B", make_date(2), 2.0, -0.5, "missed"),
        (None, 26, "A", make_date(26), None, 0.1, "unexplained"),
    ]
    check("split_reconciliation", expected, **split_market)


@pytest.mark.usefixtures("as_if_huge")
def test_split_adjusted_prices(check, split_market):
    expected = []
    for row in split_market["daily_prices"]:
        factor = 2.0 if row["row_id"] < 11 else 1.0
        expected.append(
            (
                row["row_id"],
                row["name"],
                row.get("date"),
                *[row["close"] / factor] * 4,
                factor,
                factor,
            )
        )
    check("split_adjusted_prices", expected, **split_market)
