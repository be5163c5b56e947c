import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from squarebook.session import CHECKPOINT_SETTING, build_session, session_settings
from tests.support.rows import LARGE_SCALE_SETTINGS


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            CHECKPOINT_SETTING: str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # This time zone has a DST transition on 2025-03-09, which must not affect any result.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def folder(tmp_path: Path) -> str:
    """Return a temporary path for a job's output tables."""
    return str(tmp_path / "out")


@pytest.fixture
def inputs(tmp_path: Path) -> str:
    """Return a temporary path for the input tables a test builds."""
    return str(tmp_path / "in")


@pytest.fixture(params=["small", "as_if_huge"])
def either_size(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test twice: with default settings, and forcing the code paths for skewed keys and non-broadcast lookups."""
    with session_settings(
        spark, LARGE_SCALE_SETTINGS if request.param == "as_if_huge" else {}
    ):
        yield
