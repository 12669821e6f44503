"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_fleet import build_edge_case_tables
from tests.builders import changed_setting, write_tables
from thermofleet.plans.skew import LONG_GROUP_SETTING
from thermofleet.session import apply_defaults
from thermofleet.sources.stored_table import BUCKETS_CONFIG_KEY


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.retainedExecutions": "5",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "3g",
        BUCKETS_CONFIG_KEY: "4",
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    yield apply_defaults(session)
    session.stop()


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark setting until the test ends."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(
            changed_setting(spark, name, value)
        )


@pytest.fixture(params=["whole", "sliced"])
def any_group_length(request, setting):
    """Run a test with the default skew threshold, then with one that nearly all groups exceed."""
    if request.param == "sliced":
        setting(LONG_GROUP_SETTING, "2")


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 sample fleet datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample data")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())
