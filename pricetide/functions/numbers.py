"""Numeric helpers that handle nulls, non-finite values, overflow and division by zero."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

BYTES_PER_MB = 1024 * 1024


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and +/-infinity with null. Spark orders NaN above infinity, so one comparison covers all three."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(F.abs(value) < float("inf"), value)


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and +/-infinity with null in every floating-point column."""
    float_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    ]
    return df.withColumns({name: finite_or_null(name) for name in float_columns})


def to_double_literal(value: float) -> str:
    """Format the value as a full-precision SQL double literal."""
    return f"double('{float(value)!r}')"


def epoch_micros(timestamp_ntz: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to epoch microseconds, independent of the session time zone and its DST gaps."""
    seconds = (timestamp_ntz - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
        "decimal(20,6)"
    )
    return (seconds * 1_000_000).cast("long")


def exact_sum(value: Column | str) -> Column:
    """Sum the non-null integers as a 38-digit decimal, returning 0 if there are none."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(value.cast("decimal(38,0)")), F.lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Return the `exact_sum` aggregate as a 64-bit integer.

    Overflow returns null, so a single outlier can't fail a job or permanently block a stream.
    """
    return exact_sum(value).try_cast("long")


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Divide two columns, returning null if either is null and 0 if the divisor is not positive."""
    both_not_null = dividend.isNotNull() & divisor.isNotNull()
    return F.when(both_not_null, F.when(divisor > 0, dividend / divisor).otherwise(0.0))


def rounded_quotient(dividend: Column, divisor: Column, digits: int) -> Column:
    """Divide an integer by a positive integer and round half to even at `digits` decimal places.

    Uses decimal division to 18 places, because floating-point error could round an exact tie either way.
    """
    return F.bround(
        F.try_divide(dividend.cast("decimal(20,0)"), divisor.cast("decimal(18,0)")),
        digits,
    ).cast("double")
