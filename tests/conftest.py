"""Shared fixtures for the Spark session and source data directories."""

from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from hypothesis import settings
from pyspark.sql import DataFrame, SparkSession

from landfall.domain.schemas import SCHEMAS
from landfall.operators.components import EDGES_PER_TASK_SETTING
from landfall.operators.joins import BROADCAST_LIMIT_SETTING
from landfall.operators.ordering import MAX_WINDOW_ROWS_SETTING
from landfall.session import build_session, session_settings
from landfall.sources.catalog import Database
from tests.awkward_tables import generate_edge_case_rows, write_tables
from tests.support import get_test_data_dir, create_df, create_database

settings.register_profile(
    "spark", deadline=None, max_examples=8, database=None, derandomize=True
)
settings.load_profile("spark")

# Force small test tables through the code paths used for large datasets.
LARGE_SCALE_SETTINGS = {
    BROADCAST_LIMIT_SETTING: "0",
    MAX_WINDOW_ROWS_SETTING: "4",
    EDGES_PER_TASK_SETTING: "50",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    temp_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(temp_dir / "checkpoints"))
    return session


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[[str, list], DataFrame]:
    """Return a factory that builds a source table from tuples or dicts. Missing keys are null."""
    return lambda name, rows: create_df(spark, rows, SCHEMAS[name])


@pytest.fixture
def database(spark: SparkSession, tmp_path: Path) -> Database:
    return create_database(spark, str(tmp_path / "database"))
