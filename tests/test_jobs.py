"""End-to-end tests for the batch jobs, from input paths to persisted outputs."""

import shutil
from pathlib import Path
from unittest.mock import patch

import pandas as pd
import pyarrow.parquet as pq
import pytest

from pricetide.cli import main
from pricetide.functions.signals import Periods
from pricetide.jobs.convert import convert_delivery
from pricetide.jobs.dashboard import MissingPredictionsError, publish_dashboard
from pricetide.jobs.end_to_end import prices_to_report
from pricetide.jobs.forecast import score_delivery, train_on_delivery
from pricetide.jobs.stores import IndicatorStore, PriceStore
from pricetide.ml.forest import ForestSettings, PriceForestEstimator
from pricetide.ml.linear import LeastSquaresEstimator
from pricetide.plans.deliveries import ENRICH_PRICES_JOB_SQL
from pricetide.plans.prices import PRICE_UPSERT_SQL, TICKER_SUMMARY_SQL
from pricetide.sources.formats import publish
from tests import brute_force
from tests.awkward_market import HOT_TICKER, write_csv_files
from tests.support import (
    Stopped,
    assert_same_rows,
    get_plan_text,
    rows_of,
    run_sql,
    stop_before_marking,
    write_table,
)

LINEAR_MODELS = {"Linear Regression": LeastSquaresEstimator()}
ALL_MODELS = {
    **LINEAR_MODELS,
    "Random Forest": PriceForestEstimator(ForestSettings(trees=3, depth=4)),
}


@pytest.fixture(scope="module")
def delivery(awkward_records, tmp_path_factory) -> str:
    return str(
        write_csv_files(
            awkward_records["price_csv_lines"], tmp_path_factory.mktemp("delivery")
        )
    )


@pytest.fixture(scope="module")
def trained(spark, delivery, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("forecast")
    return output_dir, train_on_delivery(spark, delivery, str(output_dir), ALL_MODELS)


def test_forecast_job_scores_all_labelled_rows_from_csv_files(awkward_dir, trained):
    output_dir, (predictions_df, metrics_df) = trained
    labelled_pdf = brute_force.add_split_columns(
        brute_force.table(
            awkward_dir,
            f"""SELECT *, lead(close) OVER (PARTITION BY name ORDER BY date, line_id) AS target
                FROM ({ENRICH_PRICES_JOB_SQL}) QUALIFY target IS NOT NULL""",
        )
    )
    labelled_pdf["fitted"] = brute_force.predict_least_squares(
        labelled_pdf[~labelled_pdf["is_test"]], labelled_pdf
    )
    expected = labelled_pdf[
        ["date", "name", "close", "target", "fitted", "is_test"]
    ].itertuples(index=False)
    assert_same_rows(
        predictions_df.drop("line_id", "random_forest_pred"), expected, 1e-7
    )

    split_counts = (
        int((~labelled_pdf["is_test"]).sum()),
        int(labelled_pdf["is_test"].sum()),
    )
    assert_same_rows(
        metrics_df.select("name", "train_rows", "test_rows"),
        [(name, *split_counts) for name in ALL_MODELS],
    )
    assert {path.name for path in output_dir.iterdir()} == {
        "enriched.csv",
        "models",
        "predictions.csv",
        "metrics.csv",
    }


def test_saved_models_reproduce_training_predictions(
    spark, delivery, trained, tmp_path
):
    output_dir, (predictions_df, _) = trained
    scored_df = score_delivery(
        spark, delivery, str(output_dir / "models"), str(tmp_path)
    )
    assert_same_rows(
        scored_df.join(predictions_df, "line_id", "left_semi"),
        predictions_df.select(*scored_df.columns),
        0,
    )
    assert (
        scored_df.count()
        == predictions_df.count() + scored_df.select("name").distinct().count()
    )


def test_dashboard_charts_selected_ticker_in_date_order(spark, trained, tmp_path):
    output_dir, (predictions_df, _) = trained
    cards_df, forecast_chart_df, _ = publish_dashboard(
        spark,
        str(output_dir / "predictions.csv"),
        str(output_dir / "enriched.csv"),
        str(tmp_path),
        ticker=HOT_TICKER,
    )
    (card,) = cards_df.collect()
    assert (
        card.position
        == sorted(
            name for (name,) in rows_of(predictions_df.select("name").distinct())
        ).index(HOT_TICKER)
        + 1
    )
    assert_same_rows(
        forecast_chart_df,
        predictions_df.where(predictions_df["name"] == HOT_TICKER).select(
            *forecast_chart_df.columns
        ),
    )
    for chart, point_count in (
        ("forecast_chart", int(card.data_points)),
        ("indicator_chart", card.indicator_points),
    ):
        part_files = sorted((tmp_path / f"{chart}.parquet").glob("part-*"))
        dates = [
            day
            for path in part_files
            for day in pq.read_table(path)["date"].to_pylist()
        ]
        assert (len(dates), dates) == (point_count, sorted(dates))


def test_dashboard_requires_predictions_but_not_indicators(
    spark, awkward_dir, tmp_path
):
    missing_path = str(tmp_path / "missing.csv")
    output_dir = str(tmp_path / "out")
    write_table(tmp_path, "past_predictions", [])
    for predictions_path in (missing_path, str(tmp_path / "past_predictions.parquet")):
        with pytest.raises(MissingPredictionsError, match="Run the forecast job first"):
            publish_dashboard(spark, predictions_path, missing_path, output_dir)

    cards_df, _, indicator_chart_df = publish_dashboard(
        spark, f"{awkward_dir}/past_predictions.parquet", missing_path, output_dir
    )
    assert {card.indicator_points for card in cards_df.collect()} == {0}
    assert indicator_chart_df.isEmpty()


def test_interrupted_run_resumes_from_incomplete_stage(
    spark, awkward_dir, awkward_records, tmp_path
):
    source_path = shutil.copy(Path(awkward_dir) / "daily_prices.parquet", tmp_path)
    output_dir = tmp_path / "out"

    def run_job():
        return prices_to_report(spark, source_path, str(output_dir), LINEAR_MODELS)

    def list_part_files(*stages):
        return {
            path for stage in stages for path in (output_dir / stage).rglob("part-*")
        }

    def build_expected_report():
        labelled_pdf = brute_force.load_labelled_prices(tmp_path)
        train_pdf = labelled_pdf[~labelled_pdf["is_test"]]
        return [
            (
                name,
                len(group),
                brute_force.mae(
                    group, brute_force.predict_least_squares(train_pdf, group)
                ),
                min(group.date),
                max(group.date),
            )
            for name, group in labelled_pdf.groupby("name")
        ]

    with stop_before_marking("predictions", "pricetide.jobs.end_to_end"), pytest.raises(
        Stopped
    ):
        run_job()
    committed_files = list_part_files("enriched.parquet", "models")
    uncommitted_files = list_part_files("predictions.parquet")
    assert_same_rows(run_job(), build_expected_report(), 1e-7)
    assert list_part_files("enriched.parquet", "models") == committed_files
    assert list_part_files("predictions.parquet").isdisjoint(uncommitted_files)

    write_table(tmp_path, "daily_prices", awkward_records["daily_prices"][:1000])
    assert_same_rows(run_job(), build_expected_report(), 1e-7)


@pytest.mark.usefixtures("spark")
def test_cli_runs_jobs_and_queries(awkward_dir, delivery, tmp_path, capsys):
    main(["queries"])
    assert "ticker_summary: " in capsys.readouterr().out

    main(
        [
            "query",
            "ticker_summary",
            "--data-dir",
            awkward_dir,
            "--output",
            str(tmp_path),
        ]
    )
    assert_same_rows(
        pq.read_table(tmp_path / "ticker_summary.parquet"),
        run_sql(awkward_dir, TICKER_SUMMARY_SQL),
    )

    main(["quarantine", "--source", delivery, "--output", str(tmp_path)])
    reasons = pq.read_table(tmp_path / "quarantine.parquet")["reason"].to_pylist()
    assert set(reasons) == {"bad_header", "bad_shape", "bad_date", "bad_number"}

    missing_path = str(tmp_path / "nowhere.csv")
    with pytest.raises(SystemExit, match="no predictions"):
        main(
            [
                "dashboard",
                "--predictions",
                missing_path,
                "--enriched",
                missing_path,
                "--output",
                str(tmp_path),
            ]
        )


def test_cli_upserts_prices_in_batch_and_streaming_modes(spark, awkward_dir, tmp_path):
    prices_path, updates_path = (
        f"{awkward_dir}/{name}.parquet" for name in ("daily_prices", "price_updates")
    )
    main(
        [
            "update",
            "--prices",
            prices_path,
            "--updates",
            updates_path,
            "--output",
            str(tmp_path / "batch"),
        ]
    )
    assert_same_rows(
        PriceStore(spark, str(tmp_path / "batch/prices")).read(),
        run_sql(awkward_dir, PRICE_UPSERT_SQL),
    )

    stream_args = [
        "stream",
        "enriched-upsert",
        "--source",
        f"{updates_path}*",
        "--output",
        str(tmp_path / "stream"),
    ]
    with pytest.raises(SystemExit, match="needs --prices"):
        main(stream_args)
    main([*stream_args, "--prices", prices_path, "--flush"])
    assert_same_rows(
        *(
            IndicatorStore(spark, str(tmp_path / mode / "indicators")).read()
            for mode in ("batch", "stream")
        )
    )


@pytest.mark.usefixtures("spark")
def test_cli_forwards_period_date_format_and_ticker_options(awkward_dir, tmp_path):
    lines = [
        f"{day:02}.01.2024,1,1,1,{close},1,A"
        for day, close in ((3, 12), (1, 10), (2, 14))
    ]
    (tmp_path / "prices.csv").write_text(
        "\n".join(["date,open,high,low,close,volume,name", *lines])
    )
    options = ["--sma-period", "2", "--rsi-period", "1", "--date-formats", "dd.MM.yyyy"]
    main(
        [
            "enrich",
            "--source",
            str(tmp_path / "prices.csv"),
            "--output",
            str(tmp_path),
            *options,
        ]
    )
    enriched_pdf = pd.concat(
        map(pd.read_csv, (tmp_path / "enriched.csv").glob("part-*"))
    )
    expected = [
        ("2024-01-01", 10.0, 0.0),
        ("2024-01-02", 12.0, 100.0),
        ("2024-01-03", 13.0, 0.0),
    ]
    assert_same_rows(
        enriched_pdf[["date", "sma", "rsi"]].itertuples(index=False), expected, 1e-6
    )

    main(
        [
            "query",
            "ticker_kpis",
            "--data-dir",
            awkward_dir,
            "--output",
            str(tmp_path),
            "--ticker",
            "AAA",
        ]
    )
    assert pq.read_table(tmp_path / "ticker_kpis.parquet")["name"].to_pylist() == [
        "AAA"
    ]
    with pytest.raises(SystemExit, match="covers all tickers"):
        main(["query", "market_breadth", "--data-dir", awkward_dir, "--ticker", "AAA"])


def test_scoring_uses_indicator_periods_from_training(
    spark, delivery, trained, tmp_path
):
    predictions_df, _ = train_on_delivery(
        spark, delivery, str(tmp_path), LINEAR_MODELS, Periods(sma=3, rsi=2)
    )
    scored_df = score_delivery(spark, delivery, str(tmp_path / "models"), str(tmp_path))
    assert_same_rows(
        scored_df.join(predictions_df, "line_id", "left_semi"),
        predictions_df.select(*scored_df.columns),
        0,
    )
    assert scored_df.intersect(
        trained[1].predictions.select(*scored_df.columns)
    ).isEmpty()


def test_conversion_reports_total_volume_int64_overflow(spark, tmp_path):
    lines = [
        "date,open,high,low,close,volume,name",
        *(f"2024-01-02,1,1,1,1,{volume},A" for volume in (2**63 - 1, 5)),
    ]
    (tmp_path / "prices.csv").write_text("\n".join(lines))
    (file_stats,) = convert_delivery(
        spark, str(tmp_path / "prices.csv"), str(tmp_path)
    ).collect()
    assert (file_stats.row_count, file_stats.total_volume) == (2, None)
    assert rows_of(pq.read_table(tmp_path / "oversized_volumes.parquet")) == [
        (file_stats.file_name, 2**63 + 4)
    ]


def test_forecast_job_runs_vectorized_scoring_once_for_predictions_and_metrics(
    spark, delivery, tmp_path
):
    with patch("pricetide.jobs.forecast.publish", wraps=publish) as publish_spy:
        train_on_delivery(spark, delivery, str(tmp_path), ALL_MODELS)
    plans = {
        Path(call.args[1]).name: get_plan_text(call.args[0])
        for call in publish_spy.call_args_list
    }
    arrow_eval_counts = {
        name: plan.count("ArrowEvalPython") for name, plan in plans.items()
    }
    assert arrow_eval_counts == {
        "enriched.csv": 0,
        "predictions.csv": 1,
        "metrics.csv": 0,
    }
