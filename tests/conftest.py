"""Shared fixtures for the Spark session and test data directories."""

import json
import os

import pytest
from pyspark.sql import SparkSession

from shelfcast.cli import main
from shelfcast.operators import partitioning
from shelfcast.operators.partitioning import MAX_GROUP_ROWS
from shelfcast.scratch import CHECKPOINT_DIR, clear_scratch
from shelfcast.session import default_settings
from tests.awkward_tables import generate_edge_case_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        # One class loader for all queries lets them share their generated code.
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "3000")
        # A large, fractional-hour UTC offset exposes results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.sql.maxMetadataStringLength", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # The performance tests look up every stage, and Spark evicts skipped stages first.
        .config("spark.ui.retainedStages", "100000")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("scratch")))
    yield session
    clear_scratch(session)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of a generated dataset with fifty stores."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def small_tasks(spark, monkeypatch):
    """Lower the skew threshold to forty rows per group and the broadcast limit to nine rows."""
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_ROWS", 9)
    with default_settings(spark, {MAX_GROUP_ROWS: "40"}):
        yield


@pytest.fixture
def large_plans(spark, monkeypatch):
    """Force large-table plans: disable automatic broadcast joins and probe every input for skew."""
    monkeypatch.setattr(partitioning, "_BYTES_PER_ROW", 0)
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def _data_dir(request):
    """Resolve the data directory. For the edge-case tables, hot keys are split across tasks."""
    if request.param == "awkward":
        request.getfixturevalue("small_tasks")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(params=["sample", "awkward"])
def filled_dir(request):
    """Parametrize a test over the non-empty data directories."""
    return _data_dir(request)


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_data_dir(request):
    """Parametrize a test over all data directories."""
    return _data_dir(request)


@pytest.fixture
def run(spark, capsys):
    """Provide a helper that runs a CLI command with keyword options and returns its JSON report."""

    def run_command(command: str, **options) -> dict:
        arguments = [command]
        for name, value in options.items():
            values = value if isinstance(value, list) else [value]
            arguments += [f"--{name.replace('_', '-')}", *map(str, values)]
        main(arguments)
        *output_lines, report = capsys.readouterr().out.splitlines()
        run_command.printed = "\n".join(output_lines)
        return json.loads(report)

    return run_command
