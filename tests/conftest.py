from __future__ import annotations

import os

import pytest

from mealmart.session import get_session
from tests.awkward import write_edge_case_extract


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a time zone with DST to expose accidental conversion of wall-clock timestamps.
        "spark.sql.session.timeZone": "America/Toronto",
    }
    session = get_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


def _sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_extract() -> str:
    return _sample_path("sf0.001")


@pytest.fixture(scope="session")
def medium_extract() -> str:
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_extract(tmp_path_factory) -> str:
    return write_edge_case_extract(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["medium_extract", "awkward_extract"])
def either_extract(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def large_tables(spark):
    """Disable automatic broadcast joins to simulate cluster-scale tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def small_blocks(spark):
    """Split even small files into many input partitions."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.fixture(params=["small_tables", "large_tables"])
def either_size(request):
    if request.param == "large_tables":
        request.getfixturevalue("large_tables")
