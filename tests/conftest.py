"""Shared fixtures: a single local Spark application for all tests, and end-to-end job results."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from clickloom import config
from clickloom.catalog import discover_jobs
from clickloom.sources.scratch import CHECKPOINT_SETTING
from tests.awkward import make_edge_case_tables
from tests.comparing import Result, open_tables
from tests.rows import write_inputs

# Force a few hundred rows through the code paths meant for billions, in a session time zone far from UTC.
LARGE_SCALE_SETTINGS = {
    config.SKEWED_KEY_ROWS.name: "30",
    config.BROADCAST_BYTES.name: "0",
    config.CHAIN_GROUP_STATES.name: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Pacific/Kiritimati",
}


def pytest_collection_modifyitems(items):
    """Move tests that wait on background jobs to the end, so the other tests run in the meantime."""
    items.sort(key=lambda item: "result" in item.fixturenames)


@pytest.fixture(scope="session")
def application(tmp_path_factory):
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # The tests are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
    }
    session = SparkSession.builder.master("local[8]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def spark(application):
    """Return an isolated session whose configuration the test may change."""
    return application.newSession()


@pytest.fixture(params=["ordinary", "heavy"])
def either_route(request, spark):
    """Run the test twice: with no key treated as skewed, then with all keys skewed and broadcasts disabled."""
    if request.param == "heavy":
        for key, value in {
            **LARGE_SCALE_SETTINGS,
            config.SKEWED_KEY_ROWS.name: "0",
        }.items():
            spark.conf.set(key, value)
    return spark


@pytest.fixture(scope="session")
def folder_of(tmp_path_factory):
    """Return a function that maps a dataset name (`awkward`, `empty` or a sample like `sf0.01`) to its directory."""
    generated_dirs = {
        "awkward": write_inputs(
            tmp_path_factory.mktemp("awkward"), files=3, **make_edge_case_tables()
        ),
        "empty": write_inputs(tmp_path_factory.mktemp("empty")),
    }
    return lambda tables: generated_dirs.get(tables) or sample_folder(tables)


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise LookupError(
            "set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session", autouse=True)
def runs(request, application, folder_of):
    """Submit a background run for each (`job`, `tables`) pair requested through the `result` fixture.

    Query planning dominates the runtime on small tables, so jobs run concurrently and ahead of their tests.
    """

    def run_job(job: str, tables: str) -> Result:
        session = application.newSession()
        for key, value in LARGE_SCALE_SETTINGS.items() if tables == "awkward" else ():
            session.conf.set(key, value)
        return Result.of(jobs[job](session, folder_of(tables)))

    jobs = discover_jobs()
    # PySpark initializes foreachBatch support on first use. That is not thread-safe, so trigger it up front.
    application.readStream.format("rate").load().writeStream.foreachBatch(print)
    test_params = [
        item.callspec.params
        for item in request.session.items
        if "result" in item.fixturenames
    ]
    run_keys = dict.fromkeys(
        (params["job"], params["tables"]) for params in test_params
    )
    pool = ThreadPoolExecutor(6)
    yield {key: pool.submit(run_job, *key) for key in run_keys}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(runs, job, tables) -> Result:
    """Wait for the test's `job` to finish on its `tables` and return the result."""
    return runs[job, tables].result()


@pytest.fixture
def db(folder_of, tables):
    """Yield a DuckDB connection with views over the test's `tables`."""
    with open_tables(folder_of(tables)) as connection:
        yield connection
