"""Fixtures shared by all tests."""

import os
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from glyphmill.session import build_session
from glyphmill.sources.tables import SCHEMAS, table_path
from glyphmill.sources.workspace import Workspace

pytest.register_assert_rewrite("tests.support")


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="folder in TEST_DATA_DIR that the queries are compared on",
    )


def pytest_configure(config):
    config.addinivalue_line(
        "markers", "query(run): the query whose result the test is given"
    )


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session with cross joins disabled and a non-UTC time zone that must not affect results.

    Failed tasks are retried once to mimic a cluster.
    """
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.crossJoin.enabled": "false",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    return build_session("local[*,2]", conf)


@pytest.fixture(scope="session")
def data_dir(request):
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--tables")
    )


@pytest.fixture(scope="session")
def small_data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sql(data_dir):
    """Provide a function that runs DuckDB SQL on the input tables and returns an Arrow table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return lambda statement: connection.sql(statement).to_arrow_table()


@pytest.fixture(scope="module")
def started_queries(request, spark, data_dir):
    """Run the queries for a module's selected tests concurrently, since each spends most of its time waiting."""
    marks = (
        item.get_closest_marker("query")
        for item in request.session.items
        if item.module is request.module
    )
    with ThreadPoolExecutor(4) as pool:
        yield {
            query: pool.submit(lambda query=query: query(spark, data_dir).toArrow())
            for query in dict.fromkeys(mark.kwargs["run"] for mark in marks if mark)
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, started_queries):
    """Return the result of the query in the test's ``query`` marker as an Arrow table."""
    return started_queries[
        request.node.get_closest_marker("query").kwargs["run"]
    ].result()


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def session_conf(spark):
    """Provide a function that overrides Spark session options for the duration of one test."""
    original_conf = {}

    def set_options(options):
        for key, value in options.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_options
    set_options(dict(original_conf))
