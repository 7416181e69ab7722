"""Shared fixtures, including one local SparkSession for all tests.

The session time zone is neither UTC nor New York, to expose code that depends on it.
"""

import os
from collections.abc import Callable
from contextlib import suppress
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import SparkSession

from marketframe.session import SETTINGS, build_session
from marketframe.storage.scratch import shared_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "2m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def plain_spark(spark):
    """Yield a separate session with Spark's defaults for all SQL settings that the library recommends or sets."""
    session = spark.newSession()
    for key in filter(session.conf.isModifiable, SETTINGS):
        session.conf.unset(key)
    yield session
    # Creating the new session made it active, so reactivate the original.
    SparkSession(spark.sparkContext, spark._jsparkSession)


@pytest.fixture(scope="session")
def tables() -> str:
    """Return the directory containing the sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def new_disk_bytes(spark, tmp_path, monkeypatch) -> Callable[[], int]:
    """Return a function that sums the sizes of shuffle, spill and scratch files created since its last call."""
    # Other sessions may write to the shared directory too, so only checkpoints stay there, in this session's subdirectory.
    shared_folder(spark)
    monkeypatch.setattr(
        "marketframe.storage.scratch.shared_folder", lambda _: str(tmp_path)
    )
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    root_dirs = [
        *local_dirs,
        tmp_path,
        urlparse(spark.sparkContext.getCheckpointDir()).path,
    ]
    seen_files = set()

    def measure_new_bytes() -> int:
        total_bytes = 0
        for file in (
            Path(parent, name)
            for root in root_dirs
            for parent, _, names in os.walk(root)
            for name in names
        ):
            # Spark may clean up shuffle files from earlier jobs at any time.
            with suppress(FileNotFoundError):
                total_bytes += 0 if file in seen_files else file.stat().st_size
            seen_files.add(file)
        return total_bytes

    return measure_new_bytes


@pytest.fixture
def output(tmp_path) -> str:
    """Return an output path that does not exist yet."""
    return str(tmp_path / "output")
