"""Shared fixtures for Spark sessions and test data directories."""

import os
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession
from wattwarden.operators.segments import SEGMENT_ROWS_SETTING
from wattwarden.queries.catalog import QUERIES
from wattwarden.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.default.parallelism": "2",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[8]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def harsh_spark(spark):
    """Session with segments shorter than a window, auto-broadcast off and an unusual time zone."""
    session = spark.newSession()
    session.conf.set(SEGMENT_ROWS_SETTING, "40")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture(scope="session")
def small_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


class Results:
    """Cache of catalog query results for one data directory. Each query runs at most once.

    Planning dominates query time on small tables, so queries that a test module prefetches with
    ``start`` run concurrently.
    """

    def __init__(self, pool: ThreadPoolExecutor, spark: SparkSession, folder: str):
        self.pool = pool
        self.spark = spark
        self.folder = folder
        self.started: dict[str, Future] = {}

    def start(self, *names: str) -> "Results":
        for name in names:
            if name not in self.started:
                self.started[name] = self.pool.submit(self._compute, name)
        return self

    def _compute(self, name: str) -> pa.Table:
        return QUERIES[name](self.spark, self.folder).toArrow()

    def __getitem__(self, name: str) -> pa.Table:
        return self.start(name).started[name].result()


@pytest.fixture(scope="session")
def pool(spark):
    executor = ThreadPoolExecutor(6)
    yield executor
    executor.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def on_small(pool, spark, small_folder):
    return Results(pool, spark, small_folder)
