"""Shared fixtures for the Spark session and test data directories."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from grainmill.operators import lookup, skew
from grainmill.session import build_session
from tests.odd_tables import write_empty_tables, write_edge_case_tables
from tests.support import sample_data_dir


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a local Spark session in a time zone with daylight saving time, which must not affect any result."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the directory of the smallest sample dataset."""
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data directory of tables with edge-case rows."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data directory of empty tables."""
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd", "empty"])
def any_data(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def large_lookups(monkeypatch: pytest.MonkeyPatch) -> None:
    """Treat every lookup table as too large to collect or broadcast."""
    monkeypatch.setattr(lookup, "MAX_LOCAL_ROWS", 0)


@pytest.fixture
def hot_keys(monkeypatch: pytest.MonkeyPatch) -> None:
    """Treat keys with only a few rows as hot keys, and limit how many are salted."""
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 2)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 20)


@pytest.fixture
def many_tasks(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that small shuffles use multiple tasks, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
