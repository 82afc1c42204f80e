"""Daily incremental refresh: merge new days and corrections, and republish reports for the affected tickers only."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.functions.labels import mae_column, prediction_column
from pricetide.functions.signals import Tickers, normalize_tickers
from pricetide.jobs.stores import PriceStore
from pricetide.ml.forecaster import Forecaster, examples
from pricetide.ml.linear import LeastSquaresEstimator
from pricetide.operators.indicators import enrich_with_target
from pricetide.operators.reports import compute_headline_kpis
from pricetide.operators.series import MERGED_SERIES_SPEC
from pricetide.operators.skew import collect_filter_keys, stage_for_join
from pricetide.schemas import LINEAR_REGRESSION, TABLE_SCHEMAS
from pricetide.sources.batched import AppendTable, GroupedTable
from pricetide.sources.files import join_path
from pricetide.sources.formats import read_stored
from pricetide.sources.scratch import materialize, scratch_scope

_PREDICTION = prediction_column(LINEAR_REGRESSION)


class ReportStore:
    """Stores merged prices, a linear model that is fitted once, and each ticker's enriched rows, predictions and KPIs.

    A refresh records the affected tickers first and writes their KPIs last, so the next run can detect and complete
    any work left by an interrupted one.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.models = join_path(location, "models")
        self.prices = PriceStore(spark, join_path(location, "prices"))
        self._affected = AppendTable(spark, join_path(location, "affected"))
        self._enriched, self._predictions, self._figures = (
            GroupedTable(spark, join_path(location, name), ["name"])
            for name in ("enriched", "predictions", "figures")
        )

    def create(self, prices: DataFrame) -> None:
        """Fit the model and publish reports for every ticker. No-op if the store already exists."""
        if self._figures.next_batch() == 0:
            with scratch_scope():
                Forecaster.train(
                    examples(prices), {LINEAR_REGRESSION: LeastSquaresEstimator()}
                ).save(self.spark, self.models)
                self.prices.create(prices)
                self._publish(
                    self.prices.read(), prices.select("name").limit(0), batch=0
                )

    def refresh(self, updates: DataFrame) -> None:
        """Apply updates idempotently. The final state does not depend on their order or batching."""
        batch = max(self._affected.last_batch(), 0) + 1
        self._affected.append(
            updates.filter(MERGED_SERIES_SPEC.contains()).select("name").distinct(),
            batch,
        )
        with scratch_scope():
            self.prices.merge(updates)
            pending_batches = list(
                self._affected.batches(after=self._figures.next_batch() - 1)
            )
            tickers = stage_for_join(self._affected.read(pending_batches).distinct())
            prices = self.prices.read(collect_filter_keys(tickers.stored, "name")).join(
                tickers.rows, "name", "left_semi"
            )
            self._publish(prices, tickers.stored, batch)

    def figures(self, tickers: Tickers = None) -> DataFrame:
        """Return the headline KPIs for one ticker, a list of tickers or all tickers."""
        return self._figures.read(names=normalize_tickers(tickers))

    def forecast_chart(self, tickers: Tickers = None) -> DataFrame:
        predictions = self._predictions.read(names=normalize_tickers(tickers))
        return predictions.select("name", "date", "target", _PREDICTION).orderBy(
            "name", "date"
        )

    def indicator_chart(self, tickers: Tickers = None) -> DataFrame:
        enriched = self._enriched.read(names=normalize_tickers(tickers))
        return enriched.select("name", "date", "close", "sma", "rsi").orderBy(
            "name", "date"
        )

    def _publish(self, prices: DataFrame, affected_keys: DataFrame, batch: int) -> None:
        forecaster = Forecaster.load(self.spark, self.models)
        enriched = materialize(
            enrich_with_target(
                prices.drop("status"), MERGED_SERIES_SPEC, forecaster.periods
            )
        )
        scored = forecaster.predict(enriched.filter(F.col("target").isNotNull()))
        kpis = compute_headline_kpis(scored, enriched, [LINEAR_REGRESSION]).withColumn(
            "is_refreshed", F.lit(batch > 0)
        )
        self._enriched.replace(affected_keys, enriched.drop("target"), batch)
        self._predictions.replace(
            affected_keys,
            scored.select("name", "date", "close", "target", _PREDICTION),
            batch,
        )
        self._figures.replace(
            affected_keys,
            kpis.withColumnRenamed(mae_column(LINEAR_REGRESSION), "mae"),
            batch,
        )


def refresh_reports(
    spark: SparkSession, store: str, updates: str, prices: str | None = None
) -> DataFrame:
    """Apply the updates to a store and return every ticker's KPIs. If `prices` is given, create the store first."""
    report_store = ReportStore(spark, store)
    if prices:
        report_store.create(read_stored(spark, prices, TABLE_SCHEMAS["daily_prices"]))
    report_store.refresh(read_stored(spark, updates, TABLE_SCHEMAS["price_updates"]))
    return report_store.figures()
