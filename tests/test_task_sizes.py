"""Rows sorted or grouped per task stay bounded as the table grows, even with few shuffle partitions configured."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from pricetide.jobs import compaction
from pricetide.operators.quality import quality_by_ticker
from pricetide.operators.requests import indicators_as_of
from pricetide.operators.skew import MIN_HOT_ROWS_SETTING, ROWS_PER_TASK_SETTING
from tests.support import assert_same_rows, get_plan_text, settings

ROWS, TASKS = 24_000, 12
SMALL_TASKS_CONF = {
    "spark.sql.shuffle.partitions": "2",
    MIN_HOT_ROWS_SETTING: "1",
    ROWS_PER_TASK_SETTING: str(ROWS // TASKS),
}
TICKER_NAME_EXPRS = {
    "even": "string(id % 400)",
    "skewed": "if(id % 5 = 0, 'HOT', string(id % 400))",
}


def generate_prices(spark, distribution: str):
    ohlc_exprs = (
        f"double(pmod(hash(id, '{column}'), 50)) AS {column}"
        for column in ("open", "high", "low", "close")
    )
    return spark.range(ROWS).selectExpr(
        "id AS bar_id",
        f"{TICKER_NAME_EXPRS[distribution]} AS name",
        "timestampadd(SECOND, id * 10, TIMESTAMP_NTZ'2024-03-04') AS ts",
        *ohlc_exprs,
        "id % 7 AS volume",
        "ts AS published_at",
    )


def get_shuffle_partition_counts(plan: str, key: str) -> set[int]:
    """Return the partition counts of the plan's shuffles whose partitioning keys include `key`."""
    return {
        int(count)
        for count in re.findall(
            rf"Exchange hashpartitioning\([^)]*\b{key}#[^)]* (\d+)\)", plan
        )
    }


@pytest.mark.parametrize("names", TICKER_NAME_EXPRS)
def test_as_of_lookup_has_bounded_task_size(spark, names):
    bars_df = generate_prices(spark, names)
    requests_df = bars_df.selectExpr(
        "bar_id AS request_id", "name", "ts AS requested_at"
    )
    with settings(spark, SMALL_TASKS_CONF):
        actual = (
            indicators_as_of(requests_df, bars_df)
            .withColumn("task", F.spark_partition_id())
            .toArrow()
        )
    assert_same_rows(
        actual.drop_columns("task"), indicators_as_of(requests_df, bars_df)
    )
    assert actual.to_pandas()["task"].value_counts().max() < ROWS / TASKS


def test_compaction_deduplication_and_checksums_have_bounded_task_size(spark, tmp_path):
    bars_df = generate_prices(spark, "skewed")
    store = compaction.FeedStore(spark, str(tmp_path))
    store.append(bars_df.union(bars_df))
    with (
        settings(spark, SMALL_TASKS_CONF),
        patch.object(
            compaction, "write_parquet", wraps=compaction.write_parquet
        ) as write_spy,
        patch.object(
            compaction, "_checksums", wraps=compaction._checksums
        ) as checksums_spy,
    ):
        store.compact()
        plans = [
            get_plan_text(spy.call_args_list[0].args[0])
            for spy in (write_spy, checksums_spy)
        ]
    assert_same_rows(store.read().select(*bars_df.columns), bars_df)
    for plan, key in zip(plans, ("bar_id", "fingerprint"), strict=True):
        assert get_shuffle_partition_counts(plan, key) == {2 * TASKS}
        assert "Aggregate" not in plan.rpartition("Exchange hashpartitioning")[2]


@pytest.mark.parametrize("names", TICKER_NAME_EXPRS)
def test_quality_report_daily_aggregation_has_bounded_task_size(spark, names):
    date_expr = "date_add(DATE'2024-01-01', pmod(hash(bar_id), 90)) AS date"
    prices_df = generate_prices(spark, names).selectExpr(
        "*", "bar_id AS row_id", date_expr
    )
    with settings(spark, SMALL_TASKS_CONF):
        report_df = quality_by_ticker(prices_df)
        plan = get_plan_text(report_df)
        actual = report_df.toArrow()
    assert_same_rows(actual, quality_by_ticker(prices_df))
    assert get_shuffle_partition_counts(
        plan, "date" if names == "skewed" else "name"
    ) == {TASKS}
