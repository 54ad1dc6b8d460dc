"""Shared fixtures for the Spark session and the test warehouses."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from leadlight.operators import blocks
from leadlight.schema import TABLE_SCHEMAS
from leadlight.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import append_to_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "leadlight-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so test in one that observes DST.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark, monkeypatch) -> Iterator[None]:
    """Force large-table query plans: many partitions and blocks, and no automatic broadcast joins."""
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 2)
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield
    for key in conf_overrides:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic warehouse of about 4,000 leads."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Return the path to a realistic warehouse of about 400 leads."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward() -> dict[str, list[dict]]:
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward) -> str:
    """Write the edge-case rows to a warehouse with three files per table and return its path."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for part in range(3):
        append_to_tables(
            data_dir, **{name: rows[part::3] for name, rows in awkward.items()}
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Create a warehouse of empty tables and return its path."""
    return append_to_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, ())
    )
