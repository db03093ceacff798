"""Shared fixtures for the Spark session and test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import awkward_market, planted_market
from tests.rows import write_tables
from tickerlake.session import build_session

_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # UTC+14 exposes unintended time zone conversions of dates.
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
        # Hundreds of tiny queries never amortize the cost of the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Sample tables for about 60 tickers, with price momentum and high volume before gains."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR doesn't name a folder of sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Small input tables covering edge cases."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), awkward_market.generate_tables()
    )


@pytest.fixture(scope="session")
def planted_dir(spark, tmp_path_factory):
    """A small price history with dirty data and strong synthetic signals."""
    tables = {"price_history": planted_market.history()}
    return write_tables(tmp_path_factory.mktemp("planted"), tables)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """An empty version of every input table."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module")
def results(request, spark):
    """Job result futures, keyed by the `(job, data)` parameters of the module's requesting tests.

    Jobs run concurrently because a single small job leaves most cores idle.
    """

    def run_job(job, data_dir):
        return job(spark, data_dir).toArrow()

    cases = [
        (item.callspec.params["job"], item.callspec.params["data"])
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (job, data): pool.submit(run_job, job, request.getfixturevalue(data))
        for job, data in cases
    }
    pool.shutdown(cancel_futures=True)
