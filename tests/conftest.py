import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from closebell.session import build_session
from closebell.sinks.store import Store
from tests.builders import NOW, write_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # A time zone with a large, fractional UTC offset exposes results that depend on the session time zone.
    # Failed tasks are retried once, since a cluster would also retry them.
    session = build_session(
        "closebell-tests",
        {
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Marquesas",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def make_store(spark, tmp_path_factory) -> Callable[..., Store]:
    """Return a factory for stores with a fixed clock, seeded with the given rows for each table name."""

    def create_store(**tables: list[dict]) -> Store:
        seeds = write_tables(tmp_path_factory.mktemp("seed"), **tables)
        return Store(
            spark, str(tmp_path_factory.mktemp("store")), seeds, clock=lambda: NOW
        )

    return create_store


@pytest.fixture
def session_settings(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that sets Spark config values for one test. They are unset on teardown."""
    overridden_keys = []

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            spark.conf.set(key, value)
            overridden_keys.append(key)

    yield apply_settings
    for key in overridden_keys:
        spark.conf.unset(key)
