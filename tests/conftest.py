"""Fixtures for the SparkSession and the data directories used by the job tests."""

import os
from pathlib import Path

import pytest

from tests import awkward_tables
from tests.brute_force import TrafficReference
from tests.sessions import local_session

pytest.register_assert_rewrite("tests.comparing")


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="awkward",
        help="comma-separated folders under TEST_DATA_DIR to run the job tests on; "
        "'awkward' stands for small tables that the tests build",
    )


def pytest_generate_tests(metafunc):
    if "tables_name" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--tables").split(",")
        metafunc.parametrize("tables_name", dataset_names, scope="session")


@pytest.fixture(scope="session")
def spark():
    return local_session()


@pytest.fixture(scope="session")
def stored_tables():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_tables.write(
        awkward_tables.build_tables(), tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def data_dir(request, tables_name):
    if tables_name == "awkward":
        return request.getfixturevalue("awkward_dir")
    return str(request.getfixturevalue("stored_tables") / tables_name)


@pytest.fixture(scope="session")
def traffic(data_dir):
    return TrafficReference(data_dir)
