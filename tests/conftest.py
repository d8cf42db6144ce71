"""Shared fixtures. ``TEST_DATA_DIR`` points to the folder containing sf0.001, sf0.01 and sf0.1."""

import os

import pytest

from crestcast.session import build_session
from tests.odd_tables import make_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples_dir():
    if not (folder := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return folder


@pytest.fixture(scope="session")
def small_dir(samples_dir):
    """Sample dataset with about a dozen series."""
    return os.path.join(samples_dir, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(samples_dir):
    """Sample dataset with about a hundred series."""
    return os.path.join(samples_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Dataset with a few series covering the edge cases that the schemas allow."""
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Dataset with a saved model and all other tables empty."""
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        model_leaves=make_edge_case_tables()["model_leaves"],
    )
