"""Shared fixtures for the Spark session, sample tables and handwritten edge-case tables."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from foreloom.session import tune_session
from tests.limits import LARGE_INPUT, SKEWED_INPUT, settings
from tests.odd_tables import build_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    options = {
        "spark.sql.shuffle.partitions": 4,
        "spark.driver.memory": "3g",
        "spark.ui.enabled": False,
        "spark.ui.showConsoleProgress": False,
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.codegen.cache.maxEntries": 2000,
    }
    session = SparkSession.builder.master("local[*]").config(map=options).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    return tune_session(session)


@pytest.fixture(scope="session")
def samples_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(samples_dir: str) -> str:
    return os.path.join(samples_dir, "sf0.001")


@pytest.fixture(scope="session")
def training_dir(samples_dir: str) -> str:
    """Return the path of a sample dataset large enough for model training."""
    return os.path.join(samples_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(build_edge_case_tables(), tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(
    params=[{}, LARGE_INPUT, SKEWED_INPUT], ids=["small", "large", "skewed"]
)
def any_plan(spark: SparkSession, request: pytest.FixtureRequest) -> Iterator[None]:
    """Parametrize a test over the execution plans for small, large and skewed inputs."""
    with settings(spark, request.param):
        yield
