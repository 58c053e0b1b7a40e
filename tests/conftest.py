"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from fleetgauge.session import build_session
from tests.fleets import generate_messy_tables, with_skewed_keys, write_fleet


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "fleetgauge-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={scratch_dir}/derby.log",
            "spark.sql.shuffle.partitions": "8",
            # Use a large UTC offset to catch reports that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Honolulu",
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the folder containing the sample fleets sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_fleet(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def messy_fleet(tmp_path_factory) -> str:
    return write_fleet(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def skewed_fleet(tmp_path_factory) -> str:
    return write_fleet(
        tmp_path_factory.mktemp("skewed"),
        **with_skewed_keys(generate_messy_tables(seed=2), seed=2),
    )


@pytest.fixture(scope="session")
def empty_fleet(tmp_path_factory) -> str:
    return write_fleet(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Disable automatic broadcast joins and AQE partition coalescing so that small tables are planned like large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
