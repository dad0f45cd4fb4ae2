import os
from pathlib import Path

import pytest

from droveway.session import get_session


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def pytest_addoption(parser):
    parser.addoption(
        "--data-set",
        help="the folder under TEST_DATA_DIR on which to cross-check the jobs",
    )


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    """Return the selected dataset path, defaulting to the dataset with extra nulls and duplicates if available."""
    default = "odd" if Path(_dataset_path("odd")).is_dir() else "sf0.01"
    return _dataset_path(request.config.getoption("--data-set") or default)


@pytest.fixture(scope="session")
def plain_data_dir() -> str:
    return _dataset_path("sf0.01")


@pytest.fixture(scope="session")
def small_data_dir() -> str:
    return _dataset_path("sf0.001")


@pytest.fixture(scope="session")
def large_data_dir() -> str:
    return _dataset_path("sf0.1")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)
