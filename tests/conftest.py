from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.ml.classification import RandomForestClassificationModel

from tests import made_up
from txnrisk.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "txnrisk-tests",
        master="local[*]",
        settings={
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            # The recovery tests lose executor data often enough to exceed the default retry limit.
            "spark.stage.maxConsecutiveAttempts": "20",
            # Results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so small shuffles keep multiple partitions, as they would at scale."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    yield
    spark.conf.unset(key)


@pytest.fixture
def batch_scoring_only(monkeypatch):
    """Fail the test if a random forest scores row by row instead of in batches."""

    def fail_on_transform(*args):
        raise AssertionError("The forest was applied row by row")

    monkeypatch.setattr(RandomForestClassificationModel, "transform", fail_on_transform)


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory) -> Path:
    """Create a data directory of small tables covering every kind of data quality issue."""
    data_dir = tmp_path_factory.mktemp("dirty")
    made_up.write_dirty_tables(data_dir)
    return data_dir


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> Path:
    """Create a data directory of empty tables."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in made_up.SCHEMAS:
        made_up.write_table(data_dir, name, [])
    return data_dir
