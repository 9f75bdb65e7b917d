"""Shared fixtures for the Spark session and sample ledgers."""

import os
from contextlib import ExitStack
from pathlib import Path
from unittest.mock import patch

import pytest

from ledgerloom.session import changed_settings, session_builder
from ledgerloom.storage.scratch import SCRATCH_SETTING
from tests.awkward_ledger import generate_edge_case_ledger
from tests.builders import write_archive
from tests.crashes import move_and_maybe_crash


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone far from UTC to expose time zone dependencies."""
    session = (
        session_builder("tests")
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Retain stage metrics for tests/plans.py. The Spark UI stays disabled.
        .config("spark.ui.retainedJobs", "5000")
        .config("spark.ui.retainedStages", "100000")
        .config("spark.ui.showConsoleProgress", "false")
        .config(SCRATCH_SETTING, str(tmp_path_factory.mktemp("scratch")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session config until the end of the test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(changed_settings(spark, settings))


@pytest.fixture
def many_tasks(configure):
    """Disable partition coalescing and automatic broadcast joins to simulate large inputs."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="module")
def crash_prone():
    """Patch file moves so that ``run_with_injected_crashes`` can interrupt a test module's jobs."""
    with patch("ledgerloom.storage.files.move", move_and_maybe_crash):
        yield


@pytest.fixture(scope="session")
def archives(tmp_path_factory) -> dict[str, str]:
    """Return landing archive paths by name: three sample sizes, an edge-case and an empty one."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        "small": str(data_dir / "sf0.001"),
        "medium": str(data_dir / "sf0.01"),
        "large": str(data_dir / "sf0.1"),
        "awkward": write_archive(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_ledger(seed=1)
        ),
        "empty": write_archive(tmp_path_factory.mktemp("empty")),
    }
