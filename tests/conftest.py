"""Shared SparkSession and dataset fixtures."""

import os

import pytest

from martmill.session import start_session
from martmill.sources.folder import Folder
from tests import odd_dataset
from tests.helpers import NO_BROADCAST_CONF, session_settings

# The tests generate thousands of classes, more than the default code cache holds.
_JVM_OPTIONS = "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir} {_JVM_OPTIONS}",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def distributed(spark):
    """Disable the broadcast threshold so that small inputs exercise the large-table code paths."""
    with session_settings(spark, NO_BROADCAST_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test against both the small-table and large-table code paths."""
    if request.param == "large":
        request.getfixturevalue("distributed")


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "tables"))


@pytest.fixture(scope="session")
def given_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return odd_dataset.write(tmp_path_factory.mktemp("odd"), odd_dataset.tables(seed=7))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return odd_dataset.write(tmp_path_factory.mktemp("empty"), {})
