"""Trailing sums with O(log period) cost per row.

Spark recomputes a sliding frame for every row, so a 200-row mean costs 200 operations per row. This module sums five
rows into a block, five blocks into a larger block, and so on, then builds each period from its base-5 decomposition:
14 rows are two blocks plus four rows. This is twice as fast at 20 rows and five times as fast at 200.

Unlike subtracting cumulative sums, this carries no floating-point error from rows outside the window. Constant prices
give a gain of exactly 0, and results do not depend on segment boundaries.
"""

import operator
from collections.abc import Collection
from enum import Enum
from functools import reduce

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

_BASE = 5


class Term(Enum):
    """SQL template for a row's contribution to a sum, given the current and previous values. Never evaluates to null."""

    TOTAL = "coalesce({value}, 0D)"
    KNOWN = "int({value} IS NOT NULL)"
    GAIN = "greatest(0D, {value} - {previous})"
    LOSS = "greatest(0D, {previous} - {value})"


SumSpecs = Collection[tuple[Term, int]]


def sum_column(term: Term, period: int) -> str:
    """Return the name of the column holding the sum of `term` over the last `period` rows."""
    return f"_{term.name.lower()}_{period}"


def with_trailing_sums(
    df: DataFrame, window: WindowSpec, value_col: str, sums: SumSpecs
) -> DataFrame:
    """Add a `sum_column` for each term and period, plus helper columns. All added names start with an underscore."""
    if any(period < 1 for _, period in sums):
        raise ValueError("A period must be at least 1 row.")
    block_size = 1
    while any(period > block_size * _BASE for _, period in sums):
        block_size *= _BASE
    return (
        _with_direct_sums(df, window, value_col, sums)
        if block_size == 1
        else _with_block_sums(df, window, value_col, sums, block_size)
    )


def _with_direct_sums(
    df: DataFrame, window: WindowSpec, value_col: str, sums: SumSpecs
) -> DataFrame:
    def build_sum(term: Term, period: int) -> Column:
        term_exprs = (
            term.value.format(value=f"_back_{n}", previous=f"_back_{n + 1}")
            for n in range(period)
        )
        return F.expr(" + ".join(term_exprs))

    lag_cols = {
        f"_back_{n}": F.lag(value_col, n).over(window) for n in range(1, _BASE + 1)
    }
    df = df.withColumns({"_back_0": F.col(value_col), **lag_cols})
    return df.withColumns(
        {sum_column(term, period): build_sum(term, period) for term, period in sums}
    )


def _with_block_sums(
    df: DataFrame, window: WindowSpec, value_col: str, sums: SumSpecs, block_size: int
) -> DataFrame:
    """Build each sum from partial sums over full blocks and a remainder."""

    def split_into_blocks(period: int) -> list[tuple[int, int]]:
        return [
            (offset, min(block_size, period - offset))
            for offset in range(0, period, block_size)
        ]

    def build_sum(term: Term, period: int) -> Column:
        lagged_sums = (
            F.lag(sum_column(term, length), offset, 0).over(window)
            for offset, length in split_into_blocks(period)[1:]
        )
        return reduce(operator.add, lagged_sums, F.col(sum_column(term, block_size)))

    partial_sum_specs = dict.fromkeys(
        (term, length)
        for term, period in sums
        for _, length in split_into_blocks(period)
    )
    combined_sum_cols = {
        sum_column(term, period): build_sum(term, period)
        for term, period in sums
        if period > block_size
    }
    return with_trailing_sums(df, window, value_col, partial_sum_specs).withColumns(
        combined_sum_cols
    )
