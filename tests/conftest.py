import os
from pathlib import Path

import pytest

from motionsift.session import build_session
from tests.rough_tables import write_corrupted_copy


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.codegen.cache.maxEntries": "3000",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        # Results must not depend on the session time zone. This one has a DST transition in the data's two-week range.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Use four cores and allow one retry per task to mimic a cluster.
    session = build_session("local[4, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def rough_dir(tiny_dir, tmp_path_factory) -> str:
    return write_corrupted_copy(tiny_dir, tmp_path_factory.mktemp("rough"))
