import os
from pathlib import Path

import pytest

from scoreloom.runtime.session import start_session
from tests import odd_corpus
from tests.brute_force import Expected

# Favor fast JIT compilation: the tests compile many query plans and run each on few rows.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "scoreloom-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def session_with(spark):
    """Return a factory that creates a new SparkSession with the given config overrides."""

    def create_session(conf):
        session = spark.newSession()
        for key, value in conf.items():
            session.conf.set(key, value)
        return session

    return create_session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a generated corpus of 1,600 records."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write a small corpus made up almost entirely of edge cases and return its path."""
    return odd_corpus.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def odd_expected(odd_dir):
    return Expected(odd_dir)


@pytest.fixture(scope="session")
def sample_expected(sample_dir):
    return Expected(sample_dir)
