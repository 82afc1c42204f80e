"""Monitor model error metrics over a stream of labelled predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.functions.metrics import mae, rmse
from pricetide.operators.reports import unpivot_predictions
from pricetide.sources.batched import KeyedTable
from pricetide.sources.files import join_path
from pricetide.streaming.job import StreamJob


class ForecastErrors(StreamJob):
    """Computes each model's `mae` and `rmse` over four-week sliding windows that start every Monday.

    There is no watermark, so late data is never dropped. State still stays small: one entry per model and week.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.errors = KeyedTable(
            spark, join_path(output, "errors"), ["model", "window_start"]
        )

    def with_state(self, stream_df: DataFrame) -> DataFrame:
        # Windows are aligned to 1970-01-01, a Thursday, so offset by four days to start on Monday.
        sliding_window = F.window(
            F.col("date").cast("timestamp_ntz"), "28 days", "7 days", startTime="4 days"
        )
        return (
            unpivot_predictions(stream_df.filter(F.col("date").isNotNull()))
            .groupBy("model", sliding_window)
            .agg(
                F.count("*").alias("row_count"),
                mae("prediction").alias("mae"),
                rmse("prediction").alias("rmse"),
            )
            .select(
                "model",
                F.col("window.start").cast("date").alias("window_start"),
                "row_count",
                "mae",
                "rmse",
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.errors.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.errors.read()
