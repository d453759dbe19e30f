"""Shared pytest fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from stocktrace.session import build_session
from stocktrace.sources.generator import generate_tables
from tests.messy_data import generate_messy_tables
from tests.support import rows, write_tables

# On tiny tables, the JVM's C2 JIT compiler costs more time than it saves.
JAVA_OPTIONS = [
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": " ".join(JAVA_OPTIONS),
            "spark.ui.showConsoleProgress": "false",
            # Use low parallelism for tiny tables, and let sessions share the codegen cache.
            "spark.sql.leafNodeDefaultParallelism": "3",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A large, fractional UTC offset and a DST transition in late September expose
            # any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_data_dir(scale: str) -> str:
    if not (root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(root, scale))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def messy() -> dict[str, list[tuple]]:
    return generate_messy_tables(seed=1)


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory, messy) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), messy)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, messy) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), dict.fromkeys(messy, []))


@pytest.fixture(scope="session")
def demo_rows(spark) -> dict[str, list[tuple]]:
    """Return the rows of the generated 51-row dataset, sorted by key within each table."""
    return {name: sorted(rows(table)) for name, table in generate_tables(spark).items()}
