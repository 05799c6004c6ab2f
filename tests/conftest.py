import os
from collections.abc import Callable, Iterator

import pyarrow.dataset
import pytest
from pyspark.sql import DataFrame, SparkSession

from tallywatch import storage
from tallywatch.session import build_session
from tests.builders import write_tables
from tests.hostile import generate_adversarial_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Use an unusual UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("tallywatch-tests", "local[*]", spark_conf)
    yield session
    session.stop()


@pytest.fixture
def settings(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def scratch_tables(monkeypatch) -> list[tuple[DataFrame, int]]:
    """Record the source DataFrame and row count of every scratch table written during the test."""
    writes, original_store = [], storage._stored

    def store_spy(df: DataFrame, path: str) -> DataFrame:
        stored_df = original_store(df, path)
        writes.append(
            (df, pyarrow.dataset.dataset(path.removeprefix("file:")).count_rows())
        )
        return stored_df

    monkeypatch.setattr(storage, "_stored", store_spy)
    return writes


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_adversarial_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
