"""Display formatting for reports, and column names derived from model names."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_iso_date(date: Column) -> Column:
    """Format a date as yyyy-MM-dd."""
    return date.cast("date").cast("string")


def format_date_range(start_date: Column, end_date: Column) -> Column:
    """Format a date range like '2019-03-04 to 2024-03-01', or return null if either date is null."""
    return F.concat(
        format_iso_date(start_date), F.lit(" to "), format_iso_date(end_date)
    )


def format_count(count: Column) -> Column:
    """Format a count with thousands separators, like '1,204'."""
    return F.format_number(count, 0)


def format_dollars(amount: Column) -> Column:
    """Format an amount like '$1204.50', preserving nulls."""
    return F.when(amount.isNotNull(), F.format_string("$%.2f", amount))


def slugify(model_name: str) -> str:
    """'Random Forest' as 'random_forest', for column and folder names."""
    return "_".join(model_name.lower().split())


def prediction_column(model_name: str) -> str:
    """Return the name of a model's prediction column."""
    return f"{slugify(model_name)}_pred"


def mae_column(model_name: str) -> str:
    """Return the name of a model's mean absolute error column in a report."""
    return f"{slugify(model_name)}_mae"
