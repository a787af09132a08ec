"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tests import awkward
from tests.building import write_dataset
from wakeline.operators.distribution import BROADCAST_SETTING
from wakeline.session import build_session
from wakeline.storage.store import Store

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.buffer.pageSize": "2m",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=768m",
        # Results must not depend on the session time zone, so test with one that observes DST.
        "spark.sql.session.timeZone": "Europe/Copenhagen",
        # A small batch size splits groups across Arrow batches, forcing tasks to reassemble them.
        "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "awkward_folder"])
def folder(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample dataset and the edge-case dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def nothing_is_small(spark: SparkSession) -> Iterator[None]:
    """Disable broadcasting, so jobs use the code path for lookup tables too large to broadcast."""
    settings = {BROADCAST_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def in_background(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits a query and returns a future for its Arrow table.

    Queries run concurrently because a single small query leaves the cores underutilized.
    """
    pool = ThreadPoolExecutor(6)

    def submit_query(query: Callable, folder: str) -> Future:
        return pool.submit(
            inheritable_thread_target(spark)(lambda: query(spark, folder).toArrow())
        )

    yield submit_query
    pool.shutdown(cancel_futures=True)
