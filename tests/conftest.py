import os
from pathlib import Path

import pytest

from pricetide.operators.skew import BROADCAST_BYTES_SETTING, MIN_HOT_ROWS_SETTING
from pricetide.session import build_session
from tests import awkward_market
from tests.support import settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_records() -> dict[str, list[dict]]:
    return awkward_market.build()


@pytest.fixture(scope="session")
def awkward_dir(awkward_records, tmp_path_factory) -> str:
    return str(
        awkward_market.write(awkward_records, tmp_path_factory.mktemp("awkward"))
    )


@pytest.fixture
def as_if_huge(spark):
    """Force the large-table code paths on small data: split series as hot keys and disable broadcast joins."""
    large_table_conf = {
        MIN_HOT_ROWS_SETTING: "1",
        BROADCAST_BYTES_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, large_table_conf):
        yield
