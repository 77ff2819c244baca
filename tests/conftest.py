import os
from pathlib import Path

import pytest

from gaugeline.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Return a SparkSession whose time zone has a DST transition within the test data's date range.

    The transition must not affect results. Failed tasks are retried, as on a cluster.
    """
    session = build_session(
        "local[*,2]",
        {
            "spark.driver.memory": "6g",
            # The suite runs many short jobs, which do not benefit from the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(
        Path(os.environ["TEST_DATA_DIR"]) / os.environ.get("TEST_TABLES", "sf0.01")
    )
