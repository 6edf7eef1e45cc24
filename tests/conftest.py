"""Shared fixtures for the Spark session and the table snapshot directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from orderlake.operators.joins import BROADCAST_LIMIT
from orderlake.session import SessionSettings, conf_defaults, start_session
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    with start_session(
        SessionSettings("orderlake tests", "local[*]", "OFF", conf)
    ) as session:
        yield session


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def large_tables() -> str:
    """Return the path to a dataset large enough to evaluate estimates and models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), rows=600)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), rows=0)


@pytest.fixture(params=["sample", "awkward"])
def tables(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(f"{request.param}_tables")


@pytest.fixture
def nothing_fits_a_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins so that tests exercise the join strategy used for large tables."""
    with conf_defaults(
        spark, {BROADCAST_LIMIT: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield
