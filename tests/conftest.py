"""Shared Spark session and data directory fixtures."""

import os

import hypothesis
import pytest

from ledgerwing.session import build_session, local_settings
from tests import awkward
from tests.support import collect_tuples, write_tables

# Each example runs a Spark job over many generated rows, so a few examples are enough.
hypothesis.settings.register_profile(
    "spark",
    max_examples=int(os.environ.get("TEST_EXAMPLES", "10")),
    deadline=None,
    derandomize=True,
    database=None,
    phases=[hypothesis.Phase.explicit, hypothesis.Phase.generate],
    suppress_health_check=list(hypothesis.HealthCheck),
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf_overrides = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Retry failed tasks once to mimic a cluster.
        "spark.master": "local[4,2]",
        "spark.driver.memory": "4g",
        # The JVM's optimizing compiler costs more than it saves on thousands of tiny jobs.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
    }
    session = build_session("tests", local_settings(4) | conf_overrides)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the smallest sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write the edge-case tables and return their directory."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write empty tables and return their directory."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(awkward.TABLES, [])
    )


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a helper that runs a job on the given table rows and collects the result as tuples."""

    def run_job(job, **tables: list[tuple]) -> list[tuple]:
        return collect_tuples(
            job(spark, write_tables(tmp_path_factory.mktemp("rows"), **tables))
        )

    return run_job
