import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from noteloom.session import build_session
from tests.support import LARGE_TABLE_CONF, InputTables, settings


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    test_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("local[*]", {**test_conf, "spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root: Path) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture
def tables(tmp_path: Path) -> InputTables:
    return InputTables(tmp_path)


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Provide sample data with default settings, then edge-case data with large-table query plans."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(f"{request.param}_dir")
