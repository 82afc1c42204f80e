"""Explicit schemas for the input tables and the intermediate tables shared between jobs."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRICE_COLUMNS = ("open", "high", "low", "close")
BAR_COLUMNS = (*PRICE_COLUMNS, "volume")
FEATURES = (*BAR_COLUMNS, "sma", "rsi")

LINEAR_REGRESSION = "Linear Regression"
RANDOM_FOREST = "Random Forest"
MODEL_NAMES = (LINEAR_REGRESSION, RANDOM_FOREST)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_BAR_FIELDS = {
    **dict.fromkeys(PRICE_COLUMNS, DoubleType()),
    "volume": LongType(),
    "name": StringType(),
}
_FORECAST_FIELDS = {
    "date": DateType(),
    "name": StringType(),
    "close": DoubleType(),
    "target": DoubleType(),
    "linear_regression_pred": DoubleType(),
    "random_forest_pred": DoubleType(),
}

PRICES_SCHEMA = _build_schema(date=DateType(), **_BAR_FIELDS)
ENRICHED_SCHEMA = _build_schema(
    date=DateType(), **_BAR_FIELDS, sma=DoubleType(), rsi=DoubleType()
)
PREDICTIONS_SCHEMA = _build_schema(**_FORECAST_FIELDS)

TABLE_SCHEMAS = {
    "daily_prices": _build_schema(row_id=LongType(), date=DateType(), **_BAR_FIELDS),
    "intraday_prices": _build_schema(
        bar_id=LongType(),
        ts=TimestampNTZType(),
        **_BAR_FIELDS,
        published_at=TimestampNTZType()
    ),
    "price_updates": _build_schema(
        update_id=LongType(),
        date=DateType(),
        **_BAR_FIELDS,
        published_at=TimestampNTZType()
    ),
    "price_csv_lines": _build_schema(
        line_id=LongType(),
        file_name=StringType(),
        line_no=LongType(),
        line_text=StringType(),
    ),
    "past_predictions": _build_schema(
        row_id=LongType(), **_FORECAST_FIELDS, is_test=BooleanType()
    ),
    "storage_trials": _build_schema(
        trial_id=LongType(),
        run_id=LongType(),
        scale=StringType(),
        format=StringType(),
        compression=StringType(),
        phase=StringType(),
        row_count=LongType(),
        size_bytes=LongType(),
        elapsed_us=LongType(),
    ),
    "ticker_requests": _build_schema(
        request_id=LongType(), requested_at=TimestampNTZType(), name=StringType()
    ),
    "stock_splits": _build_schema(
        split_id=LongType(), name=StringType(), date=DateType(), ratio=DoubleType()
    ),
    "events": _build_schema(
        event_id=LongType(),
        ts=TimestampNTZType(),
        user_id=LongType(),
        value=DoubleType(),
    ),
}
