import os
from pathlib import Path

import pytest

from linemill.session import build_session
from tests.odd_rows import copy_with_edge_case_rows
from tests.support import CLUSTER_LIKE_CONF, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "linemill-tests",
        {
            # Allow two attempts per task so that tests can inject a failure into the first.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "2g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 "
            "-XX:ReservedCodeCacheSize=256m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
            # An unusual UTC offset exposes results that wrongly depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def cluster(spark):
    """The Spark session, configured so that small inputs exercise the large-table code paths."""
    with settings(spark, CLUSTER_LIKE_CONF):
        yield spark


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(data_root, tmp_path_factory) -> str:
    """Path to a copy of the smallest tables with edge-case rows added."""
    return copy_with_edge_case_rows(
        data_root / "sf0.001", tmp_path_factory.mktemp("tables")
    )


@pytest.fixture(scope="session")
def larger_tables(data_root) -> str:
    """Path to tables large enough for testing estimates and models."""
    return str(data_root / "sf0.01")
