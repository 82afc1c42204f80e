"""Skew handling spreads hot keys across tasks without changing results or adding shuffles for unskewed tables."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F

from pricetide.operators.cuts import SEGMENT, WindowExtent, plan_sampling
from pricetide.operators.ordering import sort_with_position
from pricetide.operators.reports import format_kpi_cards
from pricetide.operators.segments import segment_series
from pricetide.operators.series import Series
from pricetide.operators.signals import crossovers, uptrend_runs, zone_runs
from pricetide.operators.skew import KeySkew, skew_aware_join
from pricetide.plans.catalog import all_queries
from pricetide.sources.tables import read_table
from tests.support import assert_same_rows, counting_jobs, get_plan_text

NUM_ROWS = 90_000
SERIES = Series(key="key", time="time", ties=("id",), value="value")


def create_skewed_df(spark, time="id", row_id="id"):
    """Create a DataFrame with the key 'hot' in a third of its rows; `time` and `row_id` are SQL for those rows."""
    return spark.range(NUM_ROWS).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 500)) AS key",
        f"if(id % 3 = 0, {time}, id) AS time",
        f"if(id % 3 = 0, {row_id}, id) AS id",
        f"pmod(hash(if(id % 3 = 0, {row_id}, id)), 1000) AS value",
    )


def largest(df, *group_cols):
    return df.groupBy(*group_cols).count().agg(F.max("count")).first()[0]


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(name: str) -> str:
        all_queries()[name].run(spark, str(data_root / "sf0.01")).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    ("time", "row_id"), [("id", "id"), ("0L", "id"), ("NULL", "id"), ("0L", "0L")]
)
def test_segment_size_is_bounded_even_with_tied_or_identical_hot_rows(
    spark, time, row_id
):
    segments = segment_series(create_skewed_df(spark, time, row_id), SERIES, before=19)
    assert largest(segments.rows, "key", SEGMENT) < NUM_ROWS / 50
    assert segments.rows.count() < 1.05 * NUM_ROWS
    assert segments.finish(segments.rows).count() == NUM_ROWS


@pytest.mark.usefixtures("as_if_huge")
def test_segment_overlap_covers_window_when_matching_rows_are_sparse(spark):
    skewed_df = create_skewed_df(spark)
    predicate = (F.col("value") < 2) | (F.col("time") > NUM_ROWS / 2)

    def add_lag_and_lead(df, window):
        lag_id = F.lag("id", 3).over(window)
        lead_id = F.lead("id", 2).over(window)
        return df.where(predicate).withColumns({"back": lag_id, "ahead": lead_id})

    segments = segment_series(
        skewed_df,
        SERIES,
        before=WindowExtent(3, predicate),
        after=WindowExtent(2, predicate),
    )
    assert segments.is_cut
    full_window = Window.partitionBy("key").orderBy("time", "id")
    assert_same_rows(
        segments.finish(add_lag_and_lead(segments.rows, segments.window())),
        add_lag_and_lead(skewed_df, full_window),
    )


@pytest.mark.parametrize("operator", [crossovers, uptrend_runs, zone_runs])
def test_runs_and_crossovers_spanning_segments_scan_input_once(
    spark, request, operator
):
    piecewise_value_sql = f"array(id, NULL, -id, value, id)[int(id * 5 div {NUM_ROWS})]"
    df = create_skewed_df(spark).withColumn(
        "value", F.expr(piecewise_value_sql).cast("double")
    )
    expected = operator(df, SERIES).toArrow()
    request.getfixturevalue("as_if_huge")
    with patch.object(
        DataFrameWriter, "__init__", autospec=True, side_effect=DataFrameWriter.__init__
    ) as writer_spy:
        segmented_df = operator(df, SERIES)
    assert_same_rows(segmented_df, expected)
    write_plan = get_plan_text(writer_spy.call_args.args[1])
    assert SEGMENT in write_plan
    assert (
        write_plan.count("Range ("),
        get_plan_text(segmented_df).count("Range ("),
    ) == (1, 0)


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_join_spreads_hot_key_when_lookup_is_too_large_to_broadcast(spark, how):
    skewed_df = create_skewed_df(spark)
    lookup_df = (
        skewed_df.where("key = 'hot' OR key < '3'")
        .groupBy("key")
        .agg(F.count("*").alias("size"))
    )
    joined_df = skew_aware_join(skewed_df, lookup_df, "key", how)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    hot_key_df = joined_df.withColumn("task", F.spark_partition_id()).where(
        "key = 'hot'"
    )
    assert (
        hot_key_df.select("task").distinct().count()
        == spark.sparkContext.defaultParallelism
    )


def test_global_sort_preserves_order_across_partitions(spark):
    sorted_df = sort_with_position(
        create_skewed_df(spark, time="0L"), ["key", "time", "id"]
    )
    rows = sorted_df.withColumn("task", F.spark_partition_id()).toArrow().to_pandas()
    assert rows["position"].tolist() == list(range(1, NUM_ROWS + 1))
    assert rows.equals(rows.sort_values(["key", "time", "id"]))
    assert rows["task"].value_counts().max() < NUM_ROWS / 4


@pytest.mark.parametrize("cut", [False, True])
@pytest.mark.parametrize(
    "name",
    ["indicators", "intraday_indicators", "training_table", "indicators_at_request"],
)
def test_indicators_shuffle_once_and_stay_in_jvm(plan_of, request, name, cut):
    if cut:
        request.getfixturevalue("as_if_huge")
    plan = plan_of(name)
    assert plan.count("Exchange hashpartitioning") == 1
    assert (SEGMENT in plan) == cut
    assert not re.search("Python|Arrow|NestedLoop|Cartesian|SinglePartition", plan)


@pytest.mark.parametrize("name", ["market_breadth", "daily_top_movers"])
def test_market_wide_query_shuffles_once_by_ticker_and_once_by_date(plan_of, name):
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan_of(name)) == [
        "date",
        "name",
    ]


def test_ticker_filter_is_pushed_down(plan_of):
    assert "EqualTo(name,QUZOXA)" in plan_of("ticker_history")


@pytest.mark.parametrize(
    "name", ["ticker_kpis", "actual_vs_predicted", "indicator_series"]
)
def test_report_pushes_down_ticker_filter(spark, awkward_dir, name):
    query = all_queries()[name].run
    assert "EqualTo(name,AAA)" in get_plan_text(query(spark, awkward_dir, "AAA"))
    assert_same_rows(
        query(spark, awkward_dir, ["AAA", "NA"]),
        query(spark, awkward_dir).where("name IN ('AAA', 'NA')"),
    )


def test_kpi_cards_push_down_ticker_filter(spark, awkward_dir):
    tables = (
        read_table(spark, awkward_dir, name)
        for name in ("past_predictions", "daily_prices")
    )
    plan = get_plan_text(format_kpi_cards(*tables, tickers="AAA"))
    assert plan.count("FileScan") == plan.count("EqualTo(name,AAA)") == 2


def test_measured_series_are_not_counted_again(spark):
    with counting_jobs(spark) as measurement_jobs:
        series = SERIES.measured(create_skewed_df(spark))
    with counting_jobs(spark) as segmentation_jobs:
        segment_series(create_skewed_df(spark), series, before=19)
    assert len(measurement_jobs) <= 2
    assert not segmentation_jobs


@pytest.mark.parametrize("borrowed", [0, 19, 199])
def test_sample_of_huge_series_fits_in_one_task(borrowed):
    num_rows, num_tasks = 3 * 10**12, 8000
    step, fraction = plan_sampling(
        KeySkew(hot_above=num_rows // (2 * num_tasks), largest_key_rows=num_rows // 3),
        borrowed,
    )
    assert fraction * num_rows / 3 <= 500_001
    assert step / fraction < 2.5 * num_rows / num_tasks


def test_unused_columns_are_pruned(plan_of):
    plan = plan_of("close_above_sma")
    assert (
        "ReadSchema: struct<row_id:bigint,date:date,close:double,name:string>" in plan
    )


@pytest.mark.parametrize("name", ["worst_forecasts", "daily_top_movers"])
def test_top_n_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search("WindowGroupLimit .* Partial", plan_of(name))
