"""Read a delivery of price CSV files and write the complete rows, enriched with SMA and RSI."""

from pyspark.sql import DataFrame, SparkSession

from pricetide.functions.csv_fields import FieldFormats
from pricetide.functions.signals import Periods
from pricetide.operators.indicators import enrich
from pricetide.operators.series import DELIVERED_SERIES_SPEC
from pricetide.sources.deliveries import read_delivery
from pricetide.sources.files import join_path
from pricetide.sources.formats import publish
from pricetide.sources.scratch import materialize

ENRICHED = "enriched.csv"


def load_valid_rows(
    spark: SparkSession, source: str, formats: FieldFormats = FieldFormats()
) -> DataFrame:
    """Materialize a delivery's valid rows, so that sizing and then windowing the series doesn't parse it twice."""
    return materialize(read_delivery(spark, source, formats))


def enrich_delivery(
    spark: SparkSession,
    source: str,
    output: str,
    periods: Periods = Periods(),
    formats: FieldFormats = FieldFormats(),
) -> DataFrame:
    """Enrich the delivery at `source` and write `enriched.csv`. A ticker's series runs across all files."""
    enriched = enrich(
        load_valid_rows(spark, source, formats), DELIVERED_SERIES_SPEC, periods
    )
    return publish(enriched, join_path(output, ENRICHED), "enriched rows")
