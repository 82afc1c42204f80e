"""Check that every query with reference SQL matches the result of running that SQL in DuckDB."""

import pytest

from pricetide.plans.catalog import all_queries
from pricetide.streaming.backfill import BATCH_BYTES_SETTING
from tests.support import assert_matches_sql, settings

QUERIES = {name: query for name, query in all_queries().items() if query.sql}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_on_sample_data(spark, data_root, name):
    data_dir = data_root / "sf0.01"
    assert_matches_sql(
        QUERIES[name].run(spark, str(data_dir)), data_dir, QUERIES[name].sql
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_on_edge_cases_with_large_table_plans(
    spark, awkward_dir, name
):
    with settings(
        spark,
        {
            "spark.sql.session.timeZone": "America/New_York",
            BATCH_BYTES_SETTING: "50000",
        },
    ):
        assert_matches_sql(
            QUERIES[name].run(spark, awkward_dir), awkward_dir, QUERIES[name].sql
        )
