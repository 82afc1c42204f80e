"""Technical indicator definitions and the trading signals derived from them."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricetide.schemas import BAR_COLUMNS

# Default periods in rows, RSI zone thresholds, and an epsilon to avoid division by zero when there are no losses.
SMA_PERIOD = 20
RSI_PERIOD = 14
OVERBOUGHT_ABOVE = 70
OVERSOLD_BELOW = 30
RSI_EPSILON = 1e-10

# The mean of equal prices can have floating-point error, so differences below this don't count as an uptrend.
UPTREND_MARGIN = 1e-7


class Periods(NamedTuple):
    """SMA and RSI window lengths, in rows."""

    sma: int = SMA_PERIOD
    rsi: int = RSI_PERIOD


Tickers = str | Sequence[str] | None


def normalize_tickers(tickers: Tickers) -> list[str] | None:
    if tickers is None:
        return None
    return [tickers] if isinstance(tickers, str) else list(tickers)


def matches_tickers(tickers: Tickers) -> Column:
    """Build a filter for one or more tickers, or for all rows if `tickers` is None. Supports predicate pushdown."""
    return (
        F.lit(True)
        if tickers is None
        else F.col("name").isin(normalize_tickers(tickers))
    )


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true where all of the columns are non-null."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in columns))


def is_complete() -> Column:
    """Return true for bars with non-null OHLCV values. Non-finite prices must already be null."""
    return all_not_null(BAR_COLUMNS)


def gain(change: Column) -> Column:
    """Return the change if it is positive, otherwise 0 (including for null)."""
    return F.when(change > 0, change).otherwise(0.0)


def loss(change: Column) -> Column:
    """Return the magnitude of the change if it is negative, otherwise 0 (including for null)."""
    return F.when(change < 0, -change).otherwise(0.0)


def relative_strength_index(avg_gain: Column, avg_loss: Column) -> Column:
    """Compute the RSI from simple (unsmoothed) averages. A window with no gains returns 0, even if it is flat."""
    return 100 - 100 / (1 + avg_gain / (avg_loss + RSI_EPSILON))


def rsi_zone(
    rsi: Column, high: float = OVERBOUGHT_ABOVE, low: float = OVERSOLD_BELOW
) -> Column:
    """Classify the RSI as 'overbought' strictly above `high`, 'oversold' strictly below `low`, otherwise 'neutral'."""
    return (
        F.when(rsi > high, "overbought")
        .when(rsi < low, "oversold")
        .otherwise("neutral")
    )


def in_uptrend(value_column: str = "close") -> Column:
    """Return true where the value exceeds its moving average `sma`, and false if either is null."""
    return F.coalesce(F.col(value_column) - F.col("sma") > UPTREND_MARGIN, F.lit(False))


def simple_return(value: Column, previous: Column) -> Column:
    """Return the relative change from `previous`, or null if `previous` is not positive."""
    return F.when(previous > 0, value / previous - 1)
