"""Time series specifications: the key column that identifies each series and the columns that order its rows."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame

from pricetide.functions.numbers import nullify_non_finite
from pricetide.functions.signals import all_not_null
from pricetide.operators.skew import KeySkew, measure_key_skew


@dataclass(frozen=True)
class Series:
    """Specification of one series per `key`, ordered by `time` and then the tiebreaker columns `ties`, nulls last.

    Attributes:
        value: the column that indicators are computed from.
        drop_copies: whether to deduplicate redelivered rows, which share the same key, time and tiebreakers.
        one_row_per_day: whether the date range bounds each series' length, so skew handling can be skipped.
        load: key skew statistics, if known. Otherwise each operator computes them.
    """

    key: str = "name"
    time: str = "date"
    ties: tuple[str, ...] = ()
    value: str = "close"
    drop_copies: bool = False
    one_row_per_day: bool = False
    load: KeySkew | None = None

    def measured(self, df: DataFrame) -> "Series":
        """Return this spec with `load` populated, for reuse by all operators on `df`. Affects only query plans."""
        return self if self.load else replace(self, load=measure_key_skew(df, self.key))

    @property
    def order(self) -> tuple[str, ...]:
        return (self.time, *self.ties)

    def contains(self) -> Column:
        """Check whether a row belongs to a series, meaning its key and time are both non-null."""
        return all_not_null([self.key, self.time])

    def rows_of(self, df: DataFrame) -> DataFrame:
        """Return the rows that belong to a series, with non-finite numbers replaced by null."""
        return nullify_non_finite(df.filter(self.contains()))


DAILY_SERIES_SPEC = Series(ties=("row_id",))
DELIVERED_SERIES_SPEC = Series(ties=("line_id",))
MERGED_SERIES_SPEC = Series(one_row_per_day=True)
INTRADAY_SERIES_SPEC = Series(time="ts", ties=("bar_id",), drop_copies=True)
