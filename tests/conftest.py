import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from keepwell.queries.features import feature_rows
from keepwell.runtime import build_session
from keepwell.sources.raw import RawTables
from keepwell.sources.workspace import Workspace
from tests.odd_tables import write_edge_case_tables


def sample_data_dir(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def small(spark, small_dir) -> RawTables:
    return RawTables(spark, small_dir)


@pytest.fixture(scope="session")
def medium_features(spark, medium_dir, tmp_path_factory) -> DataFrame:
    return Workspace(spark, tmp_path_factory.mktemp("features")).write_features(
        feature_rows(spark, medium_dir)
    )


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, tmp_path / "workspace")


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_tasks(configure) -> None:
    """Disable AQE partition coalescing so small inputs stay spread across shuffle partitions, like a large table."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
