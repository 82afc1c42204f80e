"""Model performance reports over stored predictions, by model, ticker and time period."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.labels import (
    format_count,
    format_date_range,
    format_dollars,
    mae_column,
    prediction_column,
    slugify,
)
from pricetide.functions.metrics import absolute_error, mae, regression_scores
from pricetide.functions.numbers import nullify_non_finite
from pricetide.functions.signals import Tickers, all_not_null, matches_tickers
from pricetide.functions.totals import time_range
from pricetide.operators.ordering import desc_rounded, sort_with_position, top_per_group
from pricetide.operators.segments import segment_series
from pricetide.operators.series import DAILY_SERIES_SPEC, Series
from pricetide.schemas import MODEL_NAMES

ACTUAL = "Actual (Next Day)"
NAIVE = "Naive"


def _clean_predictions(predictions: DataFrame) -> DataFrame:
    return nullify_non_finite(predictions.filter(F.col("name").isNotNull()))


def _unpivot_columns(
    columns_by_label: Mapping[str, str], label_col: str, value_col: str
) -> Column:
    pairs = [
        F.struct(F.lit(label).alias(label_col), F.col(col_name).alias(value_col))
        for label, col_name in columns_by_label.items()
    ]
    return F.inline(F.array(*pairs))


def _prediction_columns(models: Sequence[str]) -> dict[str, str]:
    return {model: prediction_column(model) for model in models}


def unpivot_predictions(
    predictions: DataFrame, models: Sequence[str] = MODEL_NAMES
) -> DataFrame:
    """Unpivot to one row per input row and `model`, dropping rows with a missing `prediction` or `target`."""
    unpivoted_df = nullify_non_finite(predictions).select(
        "*", _unpivot_columns(_prediction_columns(models), "model", "prediction")
    )
    return unpivoted_df.filter(all_not_null(["target", "prediction"]))


def scores_by_split(
    predictions: DataFrame, models: Sequence[str] = MODEL_NAMES
) -> DataFrame:
    """Compute each model's `mae`, `rmse` and `r2` for the training and test splits."""
    return (
        unpivot_predictions(predictions.filter(F.col("is_test").isNotNull()), models)
        .groupBy("model", "is_test")
        .agg(F.count("*").alias("row_count"), *regression_scores("prediction"))
    )


def list_tickers(df: DataFrame) -> DataFrame:
    """Return the sorted distinct ticker names with their `position` and the total `ticker_count`."""
    tickers_df = sort_with_position(df.select("name").dropna().distinct(), ["name"])
    return tickers_df.withColumn("ticker_count", F.lit(tickers_df.count()).cast("long"))


def kpis_by_ticker(
    predictions: DataFrame, models: Sequence[str] = MODEL_NAMES
) -> DataFrame:
    """Compute each ticker's `data_points`, mean absolute error per model, `date_min` and `date_max`.

    Training rows are included, which favours overfitted models; `compare_with_naive` uses test rows only.
    """
    mae_exprs = [
        mae(prediction_column(model)).alias(mae_column(model)) for model in models
    ]
    return (
        _clean_predictions(predictions)
        .groupBy("name")
        .agg(F.count("*").alias("data_points"), *mae_exprs, *time_range())
    )


def compute_headline_kpis(
    predictions: DataFrame, enriched_df: DataFrame, models: Sequence[str] = MODEL_NAMES
) -> DataFrame:
    """Return `kpis_by_ticker` plus `indicator_points`, the number of points on each ticker's indicator chart."""
    point_counts_df = enriched_df.groupBy("name").agg(
        F.count("*").alias("indicator_points")
    )
    return (
        kpis_by_ticker(predictions, models)
        .join(point_counts_df, "name", "left")
        .fillna(0, "indicator_points")
    )


def format_kpi_cards(
    predictions: DataFrame,
    enriched_df: DataFrame,
    models: Sequence[str] = MODEL_NAMES,
    tickers: Tickers = None,
) -> DataFrame:
    """Format `compute_headline_kpis` for display, with each ticker's `position` in the full ticker selector.

    If `tickers` is given, only those are returned, and only the name column is read for the others.
    """
    kpis_df = compute_headline_kpis(
        predictions.filter(matches_tickers(tickers)),
        enriched_df.filter(matches_tickers(tickers)),
        models,
    )
    if tickers is None:
        cards_df = sort_with_position(kpis_df, ["name"])
    else:
        cards_df = kpis_df.join(
            list_tickers(predictions).filter(matches_tickers(tickers)), "name"
        )
    return cards_df.select(
        "name",
        "position",
        format_count(F.col("data_points")).alias("data_points"),
        *(
            format_dollars(F.col(mae_column(model))).alias(mae_column(model))
            for model in models
        ),
        format_date_range(F.col("date_min"), F.col("date_max")).alias("date_range"),
        "indicator_points",
    )


def forecast_chart_points(
    predictions: DataFrame,
    models: Sequence[str] = MODEL_NAMES,
    series: Series = DAILY_SERIES_SPEC,
) -> DataFrame:
    """Unpivot the actual next close and each forecast into chart points with `series`, `value` and `position`."""
    segments = segment_series(_clean_predictions(predictions), series)
    chart_series = _unpivot_columns(
        {ACTUAL: "target", **_prediction_columns(models)}, "series", "value"
    )
    return segments.finish(segments.with_position(segments.rows)).select(
        "name", *series.order, "position", chart_series
    )


def compare_with_naive(
    predictions: DataFrame, models: Sequence[str] = MODEL_NAMES, tolerance: float = 1e-9
) -> DataFrame:
    """Compare models with the naive no-change baseline on each ticker's test rows.

    Reports each forecast's MAE, the `best` forecast and each model's count of correctly predicted directions.
    Errors within `tolerance` of the minimum are ties, resolved in favour of the simpler forecast (listed first).
    """
    forecast_cols = {NAIVE: "close", **_prediction_columns(models)}
    mae_by_forecast = {name: mae(col_name) for name, col_name in forecast_cols.items()}
    min_mae = F.least(*mae_by_forecast.values())

    def get_direction(col_name: str) -> Column:
        return F.signum(F.col(col_name) - F.col("close"))

    return (
        _clean_predictions(predictions)
        .filter(F.col("is_test") & all_not_null(["target", *forecast_cols.values()]))
        .groupBy("name")
        .agg(
            F.count("*").alias("test_rows"),
            *(error.alias(mae_column(name)) for name, error in mae_by_forecast.items()),
            F.coalesce(
                *(
                    F.when(error - min_mae <= tolerance, name)
                    for name, error in mae_by_forecast.items()
                )
            ).alias("best"),
            *(
                F.count_if(
                    get_direction(forecast_cols[model]) == get_direction("target")
                ).alias(f"{slugify(model)}_hits")
                for model in models
            ),
        )
    )


def error_by_month(
    predictions: DataFrame, models: Sequence[str] = MODEL_NAMES
) -> DataFrame:
    """Compute each model's test `mae` and `bias` per `month`, and the `mae_change` from its previous month with data."""
    monthly_df = (
        unpivot_predictions(
            predictions.filter(F.col("is_test") & F.col("date").isNotNull()), models
        )
        .groupBy("model", F.trunc("date", "month").alias("month"))
        .agg(
            F.count("*").alias("row_count"),
            mae("prediction").alias("mae"),
            F.avg(F.col("prediction") - F.col("target")).alias("bias"),
        )
    )
    previous_mae = F.lag("mae").over(Window.partitionBy("model").orderBy("month"))
    return monthly_df.withColumn("mae_change", F.col("mae") - previous_mae)


def error_by_price_band(
    predictions: DataFrame,
    lower_bounds: Sequence[float] = (0, 5, 20, 100, 500),
    models: Sequence[str] = MODEL_NAMES,
) -> DataFrame:
    """Compute each model's test error by closing price band, alongside that of the naive no-change baseline.

    `close_above` is the band's exclusive lower bound. `relative_error` is the total absolute error divided by the
    sum of closing prices.
    """
    band = F.coalesce(
        *(
            F.when(F.col("close") > bound, float(bound))
            for bound in sorted(lower_bounds, reverse=True)
        )
    )
    return (
        unpivot_predictions(predictions.filter("is_test"), models)
        .filter(band.isNotNull())
        .groupBy("model", band.alias("close_above"))
        .agg(
            F.count("*").alias("row_count"),
            mae("prediction").alias("mae"),
            mae("close").alias("naive_mae"),
            (mae("prediction") / F.avg("close")).alias("relative_error"),
        )
    )


def find_largest_errors(
    predictions: DataFrame,
    limit: int = 5,
    models: Sequence[str] = MODEL_NAMES,
    series: Series = DAILY_SERIES_SPEC,
) -> DataFrame:
    """Return the `limit` forecasts with the largest `abs_error` per ticker and model."""
    errors_df = unpivot_predictions(_clean_predictions(predictions), models).withColumn(
        "abs_error", absolute_error("prediction")
    )
    order_cols = [desc_rounded(F.col("abs_error")), *map(F.asc, series.ties)]
    return top_per_group(errors_df, ["name", "model"], order_cols, limit)
