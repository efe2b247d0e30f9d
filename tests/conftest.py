from __future__ import annotations

import pytest

from tallyhouse.jobs.warehouse import Warehouse
from tallyhouse.session import build_session, overridden
from tallyhouse.sources.store import TableStore
from tests.awkward_tables import generate_edge_case_rows
from tests.support import LARGE_DATA_SETTINGS, write_tables


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Use UTC+14 to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
            # The suite runs thousands of tiny jobs, too short to benefit from the optimising JIT compiler.
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    with overridden(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows())


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "the warehouse"))


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))
