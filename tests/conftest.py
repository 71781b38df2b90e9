"""Shared fixtures for the Spark session and test data directories."""

import os
import uuid
from collections.abc import Callable

import pytest

from flowweir.session import build_session
from flowweir.sources.warehouse import create_temp_namespace
from tests.builders import write_tables
from tests.odd_data import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Days and windows must be in UTC regardless of the session time zone, so test with an unusual offset.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark settings for the duration of one test."""
    original_settings = {}

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Disable partition coalescing and automatic broadcast joins so small tables are planned like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def namespace(spark):
    return create_temp_namespace(spark)


@pytest.fixture
def count_jobs(spark):
    """Return a function that counts the Spark jobs triggered by a callable."""

    def count(action: Callable[[], object]) -> int:
        sc = spark.sparkContext
        group_id = uuid.uuid4().hex
        sc.setJobGroup(group_id, "counted")
        try:
            action()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(group_id))

    return count


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample data folder {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a data directory with file and model metadata but no flows, lines, scores or runs."""
    tables = generate_edge_case_tables()
    metadata_tables = {
        name: tables[name] for name in ("csv_files", "saved_models", "model_terms")
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **metadata_tables)
