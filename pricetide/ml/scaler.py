"""Z-score scaling with the population standard deviation.

MLlib's scaler uses the sample standard deviation and requires vector columns.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.schemas import FEATURES
from pricetide.sources.formats import write_parquet
from pricetide.sources.tables import create_small_dataframe


def z_column(feature: str) -> str:
    """Return the name of a feature's z-score column."""
    return f"{feature}_z"


Z_FEATURES = tuple(map(z_column, FEATURES))


@dataclass(frozen=True)
class Scaler:
    """Per-feature mean and standard deviation. Constant features use a standard deviation of 1, giving z-score 0."""

    statistics: dict[str, tuple[float, float]]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str] = FEATURES) -> "Scaler":
        stat_exprs = [
            F.struct(F.min(name), F.max(name), F.avg(name), F.stddev_pop(name))
            for name in features
        ]
        return cls(
            {
                name: (
                    (mean, stddev) if low != high and stddev else (float(low or 0), 1.0)
                )
                for name, (low, high, mean, stddev) in zip(
                    features, df.agg(*stat_exprs).collect()[0], strict=True
                )
            }
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a `<feature>_z` column for each feature."""
        return df.withColumns(
            {
                z_column(name): (F.col(name) - mean) / stddev
                for name, (mean, stddev) in self.statistics.items()
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the scaler as a Parquet table with one row per feature."""
        records = [(name, *values) for name, values in self.statistics.items()]
        write_parquet(
            create_small_dataframe(
                spark, records, "feature string, mean double, deviation double"
            ),
            path,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaler":
        return cls(
            {
                row["feature"]: (row["mean"], row["deviation"])
                for row in spark.read.parquet(path).collect()
            }
        )
