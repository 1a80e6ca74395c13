from __future__ import annotations

import os
from pathlib import Path

import pytest

from signalwatch.models.detector import StoredDetector
from signalwatch.runtime import build_session
from signalwatch.sources.tables import read_table
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "6g",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.log.level": "ERROR",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Return a directory of realistic tables with about 1,600 labelled epochs."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    """Return a directory of small synthetic tables that are far dirtier than real data."""
    return made_up.write_tables(tmp_path_factory.mktemp("odd"), made_up.tables())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    """Return a directory with the synthetic detector and empty log, upload and archive tables."""
    tables = made_up.tables()
    truncated_tables = {
        name: t if name.startswith("saved_") else t[:0] for name, t in tables.items()
    }
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), truncated_tables)


@pytest.fixture(scope="session")
def odd_log(spark, odd_tables):
    return read_table(spark, odd_tables, "train_log")


@pytest.fixture(scope="session")
def detector(spark, odd_tables):
    return StoredDetector.in_tables(spark, odd_tables).load()
