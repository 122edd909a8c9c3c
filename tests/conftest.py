"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest

from doctriage.session import build_session
from tests.support import awkward_crawl, rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            # Retry failed tasks, as on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def set_option(spark):
    """Override session config values for the duration of a test."""
    original_values = {}

    def set_conf(name, value):
        original_values.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        spark.conf.set(name, value)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def get_data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_folder():
    return get_data_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_folder():
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return rows.write_folder(tmp_path_factory.mktemp("awkward"), awkward_crawl.tables())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    """Return a data folder in which every table except ``saved_models`` is empty."""
    models = {"saved_models": awkward_crawl.tables()["saved_models"]}
    return rows.write_folder(tmp_path_factory.mktemp("empty"), models)


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_folder")
