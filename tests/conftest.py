"""Shared fixtures for the Spark session and the test data directories."""

import os
from pathlib import Path

import pytest

from mergeproof.plans.run import Run
from mergeproof.session import build_session
from tests.roughen import write_dirty_tables
from tests.support import LARGE_TABLE_SETTINGS, configured


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # Every test plans new queries on few rows, so the higher JIT tiers never pay off.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.default.parallelism": "8",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        # On a local disk the default manager starts several processes for every file it renames.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing"
            ".FileSystemBasedCheckpointFileManager"
        ),
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def exports(data_dir, tmp_path_factory) -> str:
    """Write the medium dataset with extra nulls, duplicates and key collisions; return its path."""
    output_dir = tmp_path_factory.mktemp("exports")
    write_dirty_tables(data_dir / "sf0.01", output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def small_exports(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def large_exports(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture
def run(spark) -> Run:
    """Create an isolated run with its own directory and database."""
    return Run.trial(spark)


@pytest.fixture
def scratch(spark, tmp_path):
    """An empty folder that is the session's ``spark.checkpoint.dir`` during the test."""
    with configured(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with configured(spark, {"spark.checkpoint.dir": tmp_path}):
            yield tmp_path


@pytest.fixture
def as_if_large(spark):
    """Lower the thresholds so small inputs exercise the code paths for large and skewed tables."""
    with configured(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request):
    """Run a test twice: with the default thresholds and with the large-table settings."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
