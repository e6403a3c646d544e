from __future__ import annotations

import os
from pathlib import Path

import pytest

from haulbook.session import get_spark
from haulbook.sources.warehouse import Warehouse
from tests.awkward_tables import write_edge_case_tables
from tests.support import LARGE_DATA_SETTINGS, INPUT_TABLES, settings, write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    repo_root = str(Path(__file__).parent.parent)
    os.environ["PYTHONPATH"] = os.pathsep.join(
        filter(None, [repo_root, os.environ.get("PYTHONPATH")])
    )
    session = get_spark(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            # Report finished tasks to the status tracker immediately.
            "spark.ui.liveUpdate.period": "0",
            # Use a time zone with daylight saving time to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_folder(data_root) -> str:
    """Return the path to realistic tables with nulls, duplicate rows and duplicate keys, or skip if it is missing."""
    if not (data_root / "odd").is_dir():
        pytest.skip("TEST_DATA_DIR has no folder named odd")
    return str(data_root / "odd")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder, seed=1)
    return str(folder)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for table in INPUT_TABLES:
        write_table(folder, table, [])
    return str(folder)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield
