"""Shared fixtures: the Spark session and the input table directories for query tests."""

import os

import pytest

from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import start_session, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture
def outgrown(spark):
    """A session in which every table exceeds the auto-broadcast join threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    return session


@pytest.fixture(scope="session")
def sample():
    """Directory of realistic sample tables, large enough to train the models on."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Directory of small tables in which nearly every row is an edge case."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["awkward", "sample"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def output(tmp_path):
    """An output directory path that contains a space."""
    return str(tmp_path / "job output")
