"""Streaming jobs for new daily prices and corrections, which may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.functions.labels import prediction_column
from pricetide.jobs.stores import IndicatorStore
from pricetide.ml.forecaster import Forecaster
from pricetide.operators.ordering import last_per_group
from pricetide.operators.series import MERGED_SERIES_SPEC
from pricetide.operators.skew import collect_filter_keys, stage_for_join
from pricetide.schemas import FEATURES, LINEAR_REGRESSION
from pricetide.sources.batched import KeyedTable
from pricetide.sources.files import join_path
from pricetide.streaming.job import StreamJob


class EnrichedUpsert(StreamJob):
    """Incrementally updates the enriched table to match a full recompute. The first run bootstraps from `prices`."""

    def __init__(self, spark: SparkSession, output: str, prices: DataFrame) -> None:
        super().__init__(spark, output)
        self.store = IndicatorStore(spark, join_path(output, "indicators"))
        self.store.create(prices)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # The store reserves batch 0 for the initial prices.
        self.store.refresh(batch_df, batch_id + 1)

    def result(self) -> DataFrame:
        return self.store.enriched()


class LiveForecasts(EnrichedUpsert):
    """Refreshes each updated ticker's forecast from its latest complete row, using a model saved in `models`."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        prices: DataFrame,
        models: str,
        model: str = LINEAR_REGRESSION,
    ) -> None:
        super().__init__(spark, output, prices)
        self.model = model
        self.forecaster = Forecaster.load(spark, models, only=[model])
        self.forecasts = KeyedTable(spark, join_path(output, "forecasts"), ["name"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        super().apply(batch_df, batch_id)
        updated_tickers = stage_for_join(
            batch_df.filter(MERGED_SERIES_SPEC.contains()).select("name").distinct()
        )
        enriched_df = self.store.enriched(
            collect_filter_keys(updated_tickers.stored, "name")
        ).join(updated_tickers.rows, "name", "left_semi")
        scored_df = self.forecaster.predict(
            last_per_group(
                enriched_df, ["name"], ["date", *FEATURES], MERGED_SERIES_SPEC
            )
        )
        forecasts_df = scored_df.select(
            "name",
            "date",
            "close",
            F.col(prediction_column(self.model)).alias("prediction"),
        )
        # A correction can remove a ticker's only complete row, in which case its forecast must be deleted.
        forecasts_df = forecasts_df.join(updated_tickers.stored, "name", "right")
        self.forecasts.upsert(
            forecasts_df, batch_id, remove_where=F.col("date").isNull()
        )

    def result(self) -> DataFrame:
        return self.forecasts.read()
