import os
from pathlib import Path

import pytest

from spanloom.session import create_local_session
from tests.odd_corpus import make_edge_case_tables, write_tables
from tests.support import CLUSTER_LIKE_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.driver.memory": "6g",
    }
    session = create_local_session(8, settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path to the sample corpus used in end-to-end query tests."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark configuration for the duration of a test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_on_a_cluster(settings):
    settings(CLUSTER_LIKE_CONF)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Create a data root containing edge-case rows."""
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request) -> str:
    """Parametrize a test over the sample and edge-case corpora."""
    return request.getfixturevalue(request.param)
