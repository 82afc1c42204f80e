"""DuckDB subqueries shared by the reference SQL of several queries."""


def null_non_finite_sql(table: str, *columns: str) -> str:
    """Build a subquery over `table` that replaces non-finite values in `columns` with null."""
    replacements = ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in columns
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def indicators_sql(
    source: str,
    order_by: str,
    key: str = "name",
    value: str = "close",
    rsi_period: int = 14,
    sma_period: int = 20,
) -> str:
    """Build a subquery that adds `delta`, `sma`, `avg_gain`, `avg_loss`, `rsi`, `zone` and `uptrend` to `source`."""
    return f"""(
        SELECT *, 100 - 100 / (1 + avg_gain / (avg_loss + 1e-10)) AS rsi,
               CASE WHEN rsi > 70 THEN 'overbought' WHEN rsi < 30 THEN 'oversold' ELSE 'neutral' END AS zone,
               coalesce({value} - sma > 1e-7, false) AS uptrend
        FROM (
            SELECT *, avg({value}) OVER (w ROWS {sma_period - 1} PRECEDING) AS sma,
                   avg(greatest(coalesce(delta, 0), 0)) OVER (w ROWS {rsi_period - 1} PRECEDING) AS avg_gain,
                   avg(greatest(coalesce(-delta, 0), 0)) OVER (w ROWS {rsi_period - 1} PRECEDING) AS avg_loss
            FROM (
                SELECT *, {value} - lag({value}) OVER s AS delta, row_number() OVER s AS place
                FROM {source} WINDOW s AS (PARTITION BY {key} ORDER BY {order_by}))
            WINDOW w AS (PARTITION BY {key} ORDER BY place)))"""


_PRICES = ("open", "high", "low", "close")

IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in (*_PRICES, "volume"))

DAILY_ROWS = null_non_finite_sql("daily_prices", *_PRICES)
DAILY_SERIES = (
    f"(SELECT * FROM {DAILY_ROWS} WHERE name IS NOT NULL AND date IS NOT NULL)"
)
DAILY_INDICATORS = indicators_sql(DAILY_SERIES, "date, row_id")
DAILY_ENRICHED = f"(SELECT * FROM {DAILY_INDICATORS} WHERE {IS_COMPLETE})"
DAILY_LABELLED = f"""(
    SELECT *, lead(close) OVER (PARTITION BY name ORDER BY place) AS target
    FROM {DAILY_ENRICHED} QUALIFY target IS NOT NULL)"""

BARS = null_non_finite_sql("(SELECT DISTINCT * FROM intraday_prices)", *_PRICES)
BAR_SERIES = f"(SELECT * FROM {BARS} WHERE name IS NOT NULL AND ts IS NOT NULL)"
BAR_INDICATORS = indicators_sql(BAR_SERIES, "ts, bar_id")
BAR_ROLLUP = """
    first(open ORDER BY ts, bar_id) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
    last(close ORDER BY ts, bar_id) FILTER (close IS NOT NULL) AS close,
    try_cast(coalesce(sum(volume), 0) AS BIGINT) AS volume, count(*) AS bar_count"""

MERGED_PRICES = f"""(
    SELECT name, date, open, high, low, close, volume, update_id IS NOT NULL AS is_update,
           CASE WHEN update_id IS NULL THEN 'kept'
                WHEN count(row_id) OVER (PARTITION BY name, date) > 0 THEN 'updated' ELSE 'inserted' END AS status
    FROM (FROM {DAILY_ROWS} UNION ALL BY NAME FROM {null_non_finite_sql("price_updates", *_PRICES)})
    WHERE name IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY name, date ORDER BY published_at DESC NULLS LAST, update_id DESC, row_id DESC) = 1)"""
MERGED_INDICATORS = indicators_sql(MERGED_PRICES, "date")

PREDICTIONS = null_non_finite_sql(
    "past_predictions",
    "close",
    "target",
    "linear_regression_pred",
    "random_forest_pred",
)
MODEL_ERRORS = f"""(
    SELECT *, prediction - target AS miss FROM (
        SELECT *, 'Linear Regression' AS model, linear_regression_pred AS prediction FROM {PREDICTIONS}
        UNION ALL SELECT *, 'Random Forest', random_forest_pred FROM {PREDICTIONS})
    WHERE target IS NOT NULL AND prediction IS NOT NULL)"""
