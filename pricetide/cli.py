"""Command-line interface with one subcommand per job, plus `query` for named queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from pricetide.functions.csv_fields import FieldFormats
from pricetide.functions.signals import Periods
from pricetide.jobs.compaction import TARGET_FILE_BYTES, compact_store
from pricetide.jobs.convert import convert_delivery, quarantine_delivery
from pricetide.jobs.dashboard import MissingPredictionsError, publish_dashboard
from pricetide.jobs.end_to_end import prices_to_report
from pricetide.jobs.enrich import enrich_delivery
from pricetide.jobs.forecast import score_delivery, train_on_delivery
from pricetide.jobs.period_search import RSI_CANDIDATES, SMA_CANDIDATES, search_periods
from pricetide.jobs.refresh import refresh_reports
from pricetide.jobs.replay import replay_quarantine
from pricetide.jobs.storage_benchmark import SCALES, benchmark_storage
from pricetide.jobs.stores import apply_updates
from pricetide.plans.catalog import all_queries
from pricetide.schemas import TABLE_SCHEMAS
from pricetide.session import build_session
from pricetide.sources.files import join_path
from pricetide.sources.formats import publish, read_stored
from pricetide.sources.lines import stream_text
from pricetide.sources.tables import stream_parquet
from pricetide.streaming.feed import (
    HourlyBars,
    LatestIndicators,
    RsiAlerts,
    TickerSummary,
)
from pricetide.streaming.ingest import CsvIngest
from pricetide.streaming.monitoring import ForecastErrors
from pricetide.streaming.updates import EnrichedUpsert, LiveForecasts

# Stream name -> (job class, table that defines the input Parquet schema, or None for CSV input).
_STREAMS = {
    "csv-ingest": (CsvIngest, None),
    "ticker-summary": (TickerSummary, "intraday_prices"),
    "hourly-bars": (HourlyBars, "intraday_prices"),
    "latest-indicators": (LatestIndicators, "intraday_prices"),
    "rsi-alerts": (RsiAlerts, "intraday_prices"),
    "enriched-upsert": (EnrichedUpsert, "price_updates"),
    "scoring": (LiveForecasts, "price_updates"),
    "forecast-errors": (ForecastErrors, "past_predictions"),
}

_SOURCE_HELP = "a CSV file, folder or pattern; or a *.parquet table of their lines"
_OUTPUT_HELP = "the folder to write into"
_STORE_HELP = "the folder of the store"
_UPDATES_HELP = "new days and corrections"


def run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str | None,
    file_format: str,
    ticker: str | None,
) -> None:
    """Run a named query on a directory of Parquet tables, and write the result or show its first rows."""
    query = all_queries()[name].run
    if ticker is not None and not _accepts_parameter(query, "ticker"):
        raise SystemExit(f"The query {name} covers all tickers.")
    result = (
        query(spark, data_dir) if ticker is None else query(spark, data_dir, ticker)
    )
    if output:
        publish(result, join_path(output, f"{name}.{file_format}"))
    else:
        result.show()


def run_stream(
    spark: SparkSession,
    name: str,
    source: str,
    output: str,
    every: str | None,
    max_batch_bytes: int | None,
    prices: str | None,
    models: str | None,
    flush: bool,
) -> None:
    """Run a streaming job on a landing directory, resuming from the checkpoint in the output directory."""
    job_class, table = _STREAMS[name]
    inputs = []
    if issubclass(job_class, EnrichedUpsert):
        inputs.append(
            read_stored(
                spark,
                _require_option(prices, "--prices"),
                TABLE_SCHEMAS["daily_prices"],
            )
        )
    if issubclass(job_class, LiveForecasts):
        inputs.append(_require_option(models, "--models"))
    job = job_class(spark, output, *inputs)

    if table is None:
        stream = stream_text(spark, source, max_batch_bytes)
    else:
        stream = stream_parquet(spark, source, TABLE_SCHEMAS[table], max_batch_bytes)
    job.start(stream, every).awaitTermination()
    if flush:
        job.flush()


def _require_option(value: str | None, option: str) -> str:
    if value is None:
        raise SystemExit(f"This stream needs {option}.")
    return value


def _accepts_parameter(job: Callable | None, parameter: str) -> bool:
    return job is not None and parameter in inspect.signature(job).parameters


def _add_shared_options(parser: argparse.ArgumentParser, job: Callable | None) -> None:
    if _accepts_parameter(job, "periods"):
        parser.add_argument(
            "--sma-period",
            type=int,
            default=Periods().sma,
            help="rows in the moving average",
        )
        parser.add_argument(
            "--rsi-period",
            type=int,
            default=Periods().rsi,
            help="rows in the relative strength",
        )
    if _accepts_parameter(job, "formats"):
        parser.add_argument(
            "--date-formats",
            nargs="+",
            default=FieldFormats.dates,
            help="such as MM/dd/yyyy",
        )
        parser.add_argument(
            "--thousands",
            action="store_true",
            help="numbers may group their digits by commas",
        )
        parser.add_argument(
            "--currency", default="", help="a sign that may stand before a price"
        )


def _resolve_shared_options(arguments: dict) -> None:
    if "sma_period" in arguments:
        arguments["periods"] = Periods(
            *map(arguments.pop, ("sma_period", "rsi_period"))
        )
    if "date_formats" in arguments:
        arguments["formats"] = FieldFormats(
            *map(arguments.pop, ("date_formats", "thousands", "currency"))
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pricetide", description="Price-series analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        command: str, job: Callable | None, summary: str, **path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            command, help=summary, description=job and job.__doc__
        )
        subparser.set_defaults(job=job)
        for name, help_text in path_options.items():
            subparser.add_argument(
                f"--{name.replace('_', '-')}", required=True, help=help_text
            )
        _add_shared_options(subparser, job)
        return subparser

    io_options = {"source": _SOURCE_HELP, "output": _OUTPUT_HELP}
    add_command(
        "convert", convert_delivery, "store a CSV delivery as Parquet", **io_options
    )
    add_command(
        "quarantine",
        quarantine_delivery,
        "set a delivery's unreadable lines aside",
        **io_options,
    )
    add_command(
        "enrich", enrich_delivery, "add the indicators to a delivery", **io_options
    )
    add_command(
        "forecast",
        train_on_delivery,
        "train, save and apply the next-close models",
        **io_options,
    )
    add_command(
        "score",
        score_delivery,
        "apply saved models to a delivery",
        models="the saved models",
        **io_options,
    )
    add_command(
        "run-all",
        prices_to_report,
        "enrich, train, score and report",
        source="daily prices",
        output=_OUTPUT_HELP,
    )
    update_options = {
        "prices": "the daily prices to start from",
        "updates": _UPDATES_HELP,
        "output": _OUTPUT_HELP,
    }
    add_command(
        "update",
        apply_updates,
        "merge updates into stored prices and indicators",
        **update_options,
    )

    refresh = add_command(
        "refresh",
        refresh_reports,
        "republish updated tickers",
        store=_STORE_HELP,
        updates=_UPDATES_HELP,
    )
    refresh.add_argument("--prices", help="the daily prices to create the store from")

    replay = add_command(
        "replay",
        replay_quarantine,
        "read quarantined lines again with further formats",
        store=_STORE_HELP,
    )
    replay.add_argument("--source", help="the delivery to create the store from")

    compact = add_command(
        "compact",
        compact_store,
        "compact a store of intraday bars by trading day",
        store=_STORE_HELP,
    )
    compact.add_argument("--source", help="bars to append first")
    compact.add_argument("--target-file-bytes", type=int, default=TARGET_FILE_BYTES)

    search = add_command(
        "search-periods",
        search_periods,
        "choose the periods",
        source="daily prices",
        output=_OUTPUT_HELP,
    )
    search.add_argument("--sma-periods", type=int, nargs="+", default=SMA_CANDIDATES)
    search.add_argument("--rsi-periods", type=int, nargs="+", default=RSI_CANDIDATES)

    storage = add_command(
        "storage-benchmark",
        benchmark_storage,
        "compare CSV with the Parquet codecs",
        **io_options,
    )
    storage.add_argument(
        "--scales",
        type=int,
        nargs="+",
        default=SCALES,
        help="sizes, in copies of the delivery",
    )
    storage.add_argument(
        "--discard-variants",
        dest="keep_variants",
        action="store_false",
        help="store only one variant at a time",
    )

    table_options = {
        "predictions": "the stored predictions",
        "enriched": "the stored enriched prices",
        "output": _OUTPUT_HELP,
    }
    dashboard = add_command(
        "dashboard",
        publish_dashboard,
        "publish headline figures and chart series",
        **table_options,
    )
    dashboard.add_argument("--ticker", nargs="+", help="publish only these tickers")

    stream = add_command(
        "stream",
        run_stream,
        "run a streaming job",
        source="the landing folder",
        output=_OUTPUT_HELP,
    )
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument(
        "--every",
        help="keep running with this interval, like '1 minute'; else catch up and stop",
    )
    stream.add_argument(
        "--max-batch-bytes", type=int, help="limit the input of one micro-batch"
    )
    stream.add_argument(
        "--prices", help="the daily prices that price updates start from"
    )
    stream.add_argument("--models", help="the saved models to score with")
    stream.add_argument(
        "--flush",
        action="store_true",
        help="the feed has ended: emit what is still held back",
    )

    query = add_command(
        "query",
        run_query,
        "run a named query",
        data_dir="the folder of <table>.parquet inputs",
    )
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument(
        "--output", help="store the result in this folder, under the name of the query"
    )
    query.add_argument("--ticker", help="report on this ticker alone, if the query can")
    query.add_argument(
        "--format", dest="file_format", choices=["parquet", "csv"], default="parquet"
    )
    add_command("queries", None, "list the named queries")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    if job is None:
        for name, query in all_queries().items():
            print(f"{name}: {query.purpose}")
        return
    _resolve_shared_options(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pricetide").setLevel(logging.INFO)
    try:
        job(build_session(), **arguments)
    except MissingPredictionsError as error:
        raise SystemExit(str(error)) from error
