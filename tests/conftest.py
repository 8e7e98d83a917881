"""Shared fixtures for the Spark session and test data."""

import os
from pathlib import Path

import pytest

from lexiloupe.session import build_session
from lexiloupe.sources.dataset import Dataset
from tests.made_up import deliveries, write_dataset, write_csv_files


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.driver.memory": "4g",
        # The tables are tiny, so reusing a small amount of memory is faster than allocating more.
        "spark.driver.extraJavaOptions": "-XX:+UseSerialGC -Xmn192m",
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[3]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Directory of the standard tables at the smallest scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    """Directory of synthetic tables with known topics and edge-case rows."""
    return write_dataset(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session", params=["odd_folder", "sample_folder"])
def folder(request) -> str:
    """Data directory, parametrized over the synthetic and sample datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data(spark, odd_folder) -> Dataset:
    return Dataset(spark, odd_folder)


@pytest.fixture(scope="session")
def inbox(tmp_path_factory) -> str:
    """Directory of synthetic CSV input files, some of them malformed."""
    return write_csv_files(tmp_path_factory.mktemp("inbox"), deliveries())


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def configure(spark):
    """Yield a function that sets Spark config options, which are unset on teardown."""
    changed_keys = []

    def set_option(key: str, value) -> None:
        changed_keys.append(key)
        spark.conf.set(key, value)

    yield set_option
    for key in changed_keys:
        spark.conf.unset(key)
