"""Price-series analytics on Spark: ingestion, indicators, forecasts, reports and storage recommendations."""

__version__ = "0.1.0"
