import os
from pathlib import Path

import pytest

from screenpick.session import start_session
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_tables

# Limits low enough that a few hundred rows need multiple shards, panels, slices and merge levels.
TINY_LIMITS = {
    "task_rows": 500,
    "min_task_rows": 200,
    "run_rows": 150,
    "panel_cells": 700,
    "block_cells": 1_000,
    "fan_in": 2,
    "fan_out": 4,
    "group_slice": 16,
    "head_cells": 12,
    "bucket_rows": 100,
    "file_lines": 70,
    "broadcast_bytes": 6_000,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # Tests run many code paths only briefly, so full JIT compilation would cost more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.shuffle.partitions": "8",
        # Use a non-UTC zone to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.ui.showConsoleProgress": "false",
    }
    session = start_session("screenpick-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tiled(spark):
    """Return a session configured to split even the smallest matrices into many tiles."""
    session = spark.newSession()
    for name, limit in {**TINY_LIMITS, "cores": 3}.items():
        session.conf.set(f"spark.screenpick.{name}", limit)
    return session


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
