import os
from pathlib import Path

import pytest

from shopstrata import Lakehouse, build_session
from shopstrata.scratch import temporary_scratch


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("shopstrata-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    with temporary_scratch(session):
        yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the folder containing the sample snapshots ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def lake(spark, tmp_path) -> Lakehouse:
    return Lakehouse(spark, str(tmp_path / "lake"))
