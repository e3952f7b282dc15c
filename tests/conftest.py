"""Shared fixtures for the Spark session and input tables."""

import os

import pytest

from matinee.session import build_session, override_conf
from matinee.sources.scratch import scratch_scope
from tests.awkward_tables import write_edge_case_tables
from tests.support import Tables

EDGE_CASE_DATASET = "awkward"
DEFAULT_TABLES = {
    "tables": [EDGE_CASE_DATASET],
    "all_tables": [EDGE_CASE_DATASET, "sf0.001"],
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help=f"run the query tests on this folder of TEST_DATA_DIR, or on '{EDGE_CASE_DATASET}'",
    )


def pytest_generate_tests(metafunc):
    for fixture, default in DEFAULT_TABLES.items():
        if fixture in metafunc.fixturenames:
            names = metafunc.config.getoption("tables", None) or default
            metafunc.parametrize(fixture, names, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(folder / "shared"),
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def released_scratch(spark):
    with scratch_scope(spark):
        yield


@pytest.fixture
def no_broadcasts(spark):
    with override_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    folder = tmp_path_factory.mktemp(EDGE_CASE_DATASET)
    write_edge_case_tables(folder)
    return Tables(str(folder))


def _resolve_tables(name, edge_case_tables):
    return (
        edge_case_tables
        if name == EDGE_CASE_DATASET
        else Tables(os.path.join(os.environ["TEST_DATA_DIR"], name))
    )


@pytest.fixture
def tables(request, awkward):
    return _resolve_tables(request.param, awkward)


@pytest.fixture
def all_tables(request, awkward):
    return _resolve_tables(request.param, awkward)
