"""Shared fixtures for the Spark session and test data folders."""

import os
from contextlib import chdir

import pytest

from rostrum.session import build_session
from tests.rough_data import write_dirty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session that mimics a cluster where possible.

    Partition coalescing is disabled, so groups span multiple partitions. Workers cannot import
    the package from their working directory. The time zone is not UTC.
    """
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.driver.memory": "3g",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    with chdir(tmp_path_factory.mktemp("jvm")):
        session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def session_conf(spark):
    """Yield a function that overrides session settings until the end of the test."""
    original_conf = {}

    def override_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def profiled(spark, monkeypatch) -> list[str]:
    """Record the input files of every DataFrame that the test samples for hot keys."""
    df_class, paths = type(spark.range(0)), []
    original_sample = df_class.sample

    def sample_spy(df, *args, **kwargs):
        paths.extend(df.inputFiles())
        return original_sample(df, *args, **kwargs)

    monkeypatch.setattr(df_class, "sample", sample_spy)
    return paths


def get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to a representative dataset of about 2,000 results."""
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path to a representative dataset of about 20,000 results."""
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory) -> str:
    """Return the path to a small dataset with nulls, duplicates, hot keys and edge-case strings."""
    folder = tmp_path_factory.mktemp("rough")
    write_dirty_tables(folder)
    return str(folder)
