import os

import pytest

from scoreatlas.session import build_session
from tests.support.awkward import awkward_tables
from tests.support.builders import write_tables

DATASET_BUILDERS = {"awkward": awkward_tables, "empty": dict}


def pytest_addoption(parser):
    parser.addoption(
        "--data-sets",
        default="sf0.001,awkward",
        help="comma-separated folders of TEST_DATA_DIR, or the sets that the tests build: awkward, empty",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_dir",
            metafunc.config.getoption("--data-sets").split(","),
            indirect=True,
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The test tables are tiny, so the JVM's optimising JIT compiler would cost more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # The recovery tests need immediate stage progress updates.
        "spark.ui.liveUpdate.period": "0",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory):
    if request.param in DATASET_BUILDERS:
        return write_tables(
            tmp_path_factory.mktemp(request.param), **DATASET_BUILDERS[request.param]()
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)
