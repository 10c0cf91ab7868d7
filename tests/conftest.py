from __future__ import annotations

import os
from pathlib import Path

import pytest

from gasalloc.session import build_session
from gasalloc.sources.inputs import Inputs
from tests.hostile import generate_adversarial_tables
from tests.tables import write_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with daylight saving to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shared_tables():
    """Return a function that maps a scale factor such as 'sf0.01' to its shared test data directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return lambda scale: str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("hostile"), **generate_adversarial_tables()
    )


@pytest.fixture
def make_dir(tmp_path_factory):
    """Return a factory that writes tables given as lists of tuples to a new directory; omitted tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("tables"), **tables)


@pytest.fixture
def make_inputs(spark, make_dir):
    return lambda **tables: Inputs.in_folder(spark, make_dir(**tables))
