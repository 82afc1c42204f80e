"""Tests for tables that are updated incrementally in batches."""

import random
import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from pricetide.jobs.stores import IndicatorStore, PriceStore
from pricetide.plans.common_sql import MERGED_INDICATORS
from pricetide.plans.indicators import INCREMENTAL_INDICATOR_REFRESH_SQL
from pricetide.plans.prices import PRICE_UPSERT_SQL
from pricetide.sources.batched import AppendTable, KeyedTable, CompactingTable
from pricetide.sources.files import write_hint
from pricetide.sources.tables import read_table, create_small_dataframe
from tests.support import (
    Stopped,
    to_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    get_plan_text,
    stop_before_marking,
)


def create_key_value_df(spark, *rows):
    return create_small_dataframe(spark, rows, "key string, value int")


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    table.append(create_key_value_df(spark, ("a", 1)), 0)
    with stop_before_marking("batch_"), pytest.raises(Stopped):
        table.append(create_key_value_df(spark, ("b", 2)), 1)
    assert_same_rows(table.read(), [("a", 1)])
    for _ in range(2):
        table.append(create_key_value_df(spark, ("b", 2)), 1)
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])


def test_batch_discovery_uses_hint_and_falls_back_to_listing(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    table.append(create_key_value_df(spark, ("a", 1)), 0)
    with patch(
        "pricetide.sources.batched.finished_children", side_effect=AssertionError
    ):
        table.append(create_key_value_df(spark, ("b", 2)), 4)
        assert list(table.batches()) == [4, 0]
    write_hint(spark, str(tmp_path), "")
    assert list(table.batches()) == [4, 0]


def test_compacted_table_reads_each_row_once_from_few_folders_without_listing(
    spark, tmp_path
):
    table = CompactingTable(spark, str(tmp_path), fan_in=2)
    with pytest.raises(FileNotFoundError):
        table.read()
    for batch_id in range(7):
        table.add(create_key_value_df(spark, ("a", batch_id)), batch_id)
        assert_same_rows(table.read(), [("a", i) for i in range(batch_id + 1)])
    with patch(
        "pricetide.sources.batched.finished_children", side_effect=AssertionError
    ):
        files = table.read().inputFiles()
    folders = {
        re.search(r"/((?:merged/)*)batch_0*(\d+)/", path).groups() for path in files
    }
    assert folders == {("merged/merged/", "3"), ("merged/", "5"), ("", "6")}


@pytest.mark.parametrize("level", ["merged/batch_0000000003", "merged/merged"])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(spark, tmp_path, level):
    table = CompactingTable(spark, str(tmp_path), fan_in=2)
    for batch_id in range(3):
        table.add(create_key_value_df(spark, ("a", batch_id)), batch_id)
    with stop_before_marking(level), pytest.raises(Stopped):
        table.add(create_key_value_df(spark, ("a", 3)), 3)
    assert_same_rows(table.read(), [("a", batch_id) for batch_id in range(4)])
    for batch_id in range(3, 6):
        table.add(create_key_value_df(spark, ("a", batch_id)), batch_id)
    assert_same_rows(table.read(), [("a", batch_id) for batch_id in range(6)])


def test_upserts_deletes_and_compaction_match_dict_semantics(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=3)
    rng, states = random.Random(3), [{}]
    for batch_id in range(6):
        changes = {
            key: rng.choice([None, batch_id, batch_id])
            for key in rng.sample("abcdef", 4)
        }
        table.upsert(
            create_key_value_df(spark, *changes.items()),
            batch_id,
            remove_where=F.col("value").isNull(),
        )
        states.append(
            {
                key: value
                for key, value in (states[-1] | changes).items()
                if value is not None
            }
        )
    table.upsert(create_key_value_df(spark, ("replayed", 0)), 5)

    assert_same_rows(table.read(), states[-1].items())
    for batch_id in range(1, 6):
        assert_same_rows(table.read(before=batch_id), states[batch_id].items())
    assert len(list((tmp_path / "snapshots").glob("batch_*"))) == 2


@pytest.fixture
def update_batches(spark, awkward_records):
    """Return update batches ordered newest first, so stale versions arrive after those that supersede them."""
    updates = sorted(
        awkward_records["price_updates"],
        key=lambda update: update["published_at"],
        reverse=True,
    )
    return [
        spark.createDataFrame(to_arrow_table("price_updates", batch))
        for batch in (updates[:60], updates[60:], updates)
    ]


def test_price_merge_handles_out_of_order_replayed_and_interrupted_batches(
    spark, tmp_path, awkward_dir, update_batches
):
    store = PriceStore(spark, str(tmp_path))
    store.create(read_table(spark, awkward_dir, "daily_prices"))
    with stop_before_marking("changes"), pytest.raises(Stopped):
        store.merge(update_batches[1])
    for updates_df in update_batches[:2]:
        store.merge(updates_df)
    assert_matches_sql(store.read(), awkward_dir, PRICE_UPSERT_SQL)
    store.merge(update_batches[2])
    assert_matches_sql(store.read(), awkward_dir, PRICE_UPSERT_SQL)


def test_refreshed_indicators_match_full_recomputation(
    spark, tmp_path, awkward_dir, update_batches
):
    recompute_sql = f"SELECT name, date, open, high, low, close, volume, sma, rsi FROM {MERGED_INDICATORS}"
    store = IndicatorStore(spark, str(tmp_path))
    store.create(read_table(spark, awkward_dir, "daily_prices"))
    for updates_df in update_batches[:2]:
        store.refresh(updates_df)
    assert_matches_sql(store.read(), awkward_dir, recompute_sql)

    replayed_df = store.refresh(update_batches[2]).select(
        "name", "date", "close", "sma", "rsi", "is_update"
    )
    assert_matches_sql(replayed_df, awkward_dir, INCREMENTAL_INDICATOR_REFRESH_SQL)
    assert_matches_sql(store.read(), awkward_dir, recompute_sql)


def test_single_ticker_update_scans_one_snapshot_bucket_once(
    spark, tmp_path, awkward_dir, update_batches
):
    store = IndicatorStore(spark, str(tmp_path))
    store.create(read_table(spark, awkward_dir, "daily_prices"))
    store.refresh(update_batches[0])
    with patch.object(
        DataFrameWriter, "__init__", autospec=True, side_effect=DataFrameWriter.__init__
    ) as writer_spy:
        store.refresh(update_batches[1].filter("name = 'aaa'"))
    plans = "".join(get_plan_text(df) for (_, df), _ in writer_spy.call_args_list)
    (scan,) = re.findall(".*FileScan.*/snapshots/.*", plans)
    assert re.search(r"PartitionFilters: \[.*\(key_bucket#\d+ = \d+\)\]", scan)
    assert "EqualTo(name,aaa)" in scan
