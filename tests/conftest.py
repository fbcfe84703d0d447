"""Shared fixtures: a local SparkSession, test data directories and plan results."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from feedloom.plans.catalog import PLANS
from tests.odd_tables import generate_edge_case_tables, write_tables

MAX_CONCURRENT_PLANS = 6


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # A time zone with a half-hour offset and DST exposes any dependence on the session time zone.
    # Failed tasks are retried, as they would be on a cluster.
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return str(
        write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=7))
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return str(write_tables(tmp_path_factory.mktemp("empty"), {}))


@pytest.fixture(scope="session")
def sample_dir(samples):
    return str(samples / "sf0.01")


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def result(request, data_dir, started_plans):
    """Return the Arrow table from running the plan in the test's `plan` marker on `data_dir`."""
    return started_plans[request.node].result()


@pytest.fixture(scope="module")
def started_plans(request, spark):
    """Run the plans of a module's selected tests concurrently, as one plan leaves most cores idle."""

    def run_plan(name, input_dir):
        return PLANS[name](spark.newSession(), input_dir).toArrow()

    futures = {}
    pool = ThreadPoolExecutor(MAX_CONCURRENT_PLANS)
    for test in request.session.items:
        if test.module is request.module and (
            marker := test.get_closest_marker("plan")
        ):
            input_dir = request.getfixturevalue(test.callspec.params["data_dir"])
            futures[test] = pool.submit(run_plan, *marker.args, input_dir)
    yield futures
    pool.shutdown(cancel_futures=True)
