"""Queries on delivered price CSV files."""

from pyspark.sql import DataFrame, SparkSession

from pricetide.jobs.convert import convert_delivery, quarantine_delivery
from pricetide.jobs.enrich import enrich_delivery
from pricetide.plans.common_sql import IS_COMPLETE, indicators_sql
from pricetide.sources.deliveries import infer_column_types, read_delivery
from pricetide.sources.scratch import create_scratch_folder
from pricetide.sources.tables import read_table, table_path

_SPLIT_LINES = r"""(
    SELECT *, line_no = min(line_no) OVER f AS is_header, first_value(fields) OVER (f ORDER BY line_no) AS header
    FROM (
        SELECT *, CASE WHEN regexp_full_match(body || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
                   CASE WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END
                   FOR x IN regexp_extract_all(body || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] END AS fields
        FROM (SELECT *, regexp_replace(line_text, '^\x{FEFF}|\r$', '', 'g') AS body FROM price_csv_lines)
        WHERE replace(body, ' ', '') <> '')
    WINDOW f AS (PARTITION BY file_name))"""

_VALUES = rf"""(
    SELECT *, CASE WHEN value IN ('', 'NA', 'N/A', 'NaN', 'null') THEN 'null'
                   WHEN regexp_full_match(value, ' *[+-]?\d+ *') AND try_cast(value AS BIGINT) IS NOT NULL
                       THEN 'integer'
                   WHEN regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                       AND isfinite(try_cast(value AS DOUBLE)) THEN 'decimal'
                   WHEN regexp_full_match(value, '\d\d\d\d-\d\d-\d\d')
                       AND try_cast(value AS DATE) >= DATE '0001-01-01' THEN 'date'
                   ELSE 'text' END AS kind
    FROM (
        SELECT line_id, file_name, generate_subscripts(fields, 1) AS position,
               unnest(header) AS field, unnest(fields) AS value
        FROM {_SPLIT_LINES} WHERE NOT is_header AND len(fields) = len(header)))"""

JUDGED_LINES = f"""(
    SELECT *, CASE
        WHEN list_sort([x FOR x IN header IF x IN ('date', 'open', 'high', 'low', 'close', 'volume', 'name')])
            IS DISTINCT FROM ['close', 'date', 'high', 'low', 'name', 'open', 'volume'] THEN 'bad_header'
        WHEN len(fields) IS DISTINCT FROM len(header) THEN 'bad_shape'
        WHEN bad_date THEN 'bad_date' WHEN bad_number THEN 'bad_number' END AS reason
    FROM {_SPLIT_LINES} LEFT JOIN (
        SELECT line_id,
               bool_or(field = 'date' AND kind <> 'date') AS bad_date,
               bool_or(field = 'volume' AND kind <> 'integer'
                       OR field IN ('open', 'high', 'low', 'close') AND kind IN ('date', 'text')) AS bad_number,
               try_cast(max(value) FILTER (field = 'date') AS DATE) AS date,
               try_cast(max(value) FILTER (field = 'open') AS DOUBLE) AS open,
               try_cast(max(value) FILTER (field = 'high') AS DOUBLE) AS high,
               try_cast(max(value) FILTER (field = 'low') AS DOUBLE) AS low,
               try_cast(max(value) FILTER (field = 'close') AS DOUBLE) AS close,
               try_cast(max(value) FILTER (field = 'volume') AS BIGINT) AS volume,
               max(value) FILTER (field = 'name') AS name
        FROM {_VALUES} WHERE kind <> 'null' GROUP BY line_id) USING (line_id)
    WHERE NOT is_header)"""


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid CSV lines into typed price rows, mapping columns by each file's header."""
    return read_delivery(spark, table_path(data_dir, "price_csv_lines"))


CSV_SCAN_SQL = f"SELECT line_id, date, open, high, low, close, volume, name FROM {JUDGED_LINES} WHERE reason IS NULL"


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed CSV lines and return them with their rejection reasons."""
    return quarantine_delivery(
        spark,
        table_path(data_dir, "price_csv_lines"),
        create_scratch_folder(spark, "quarantine"),
    )


CSV_QUARANTINE_SQL = f"""
    SELECT line_id, file_name, line_no, reason, line_text FROM {JUDGED_LINES} WHERE reason IS NOT NULL"""


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types to detect drift from the declared schema."""
    return infer_column_types(read_table(spark, data_dir, "price_csv_lines"))


CSV_COLUMN_TYPES_SQL = f"""
    SELECT file_name, position::INT AS position, column_name,
           CASE WHEN count(*) FILTER (kind <> 'null') = 0 THEN 'empty'
                WHEN bool_and(kind IN ('null', 'integer')) THEN 'bigint'
                WHEN bool_and(kind IN ('null', 'integer', 'decimal')) THEN 'double'
                WHEN bool_and(kind IN ('null', 'date')) THEN 'date' ELSE 'string' END AS inferred_type,
           count(*) FILTER (kind = 'null') AS null_values, count(*) FILTER (kind = 'integer') AS integer_values,
           count(*) FILTER (kind = 'decimal') AS decimal_values, count(*) FILTER (kind = 'date') AS date_values,
           count(*) FILTER (kind = 'text') AS text_values
    FROM (SELECT file_name, generate_subscripts(header, 1) AS position, unnest(header) AS column_name
          FROM {_SPLIT_LINES} WHERE is_header)
    LEFT JOIN {_VALUES} USING (file_name, position)
    GROUP BY file_name, position, column_name"""


def csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the delivery to Snappy-compressed Parquet and reconcile the output with each source file."""
    return convert_delivery(
        spark,
        table_path(data_dir, "price_csv_lines"),
        create_scratch_folder(spark, "convert"),
    )


CSV_TO_PARQUET_SQL = f"""
    SELECT file_name, count(line_id) AS row_count, count(DISTINCT name) AS ticker_count, min(date) AS date_min,
           max(date) AS date_max, avg(close) AS mean_close,
           try_cast(coalesce(sum(volume), 0) AS BIGINT) AS total_volume
    FROM (SELECT DISTINCT file_name FROM price_csv_lines)
    LEFT JOIN (FROM {JUDGED_LINES} WHERE reason IS NULL) USING (file_name)
    GROUP BY file_name"""


def enrich_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the enrichment job on the delivery and return its CSV output table."""
    return enrich_delivery(
        spark,
        table_path(data_dir, "price_csv_lines"),
        create_scratch_folder(spark, "enrich"),
    )


ENRICH_PRICES_JOB_SQL = f"""
    SELECT line_id, date, open, high, low, close, volume, name, sma, rsi
    FROM {indicators_sql(f"({CSV_SCAN_SQL} AND name IS NOT NULL AND date IS NOT NULL)", "date, line_id")}
    WHERE {IS_COMPLETE}"""
