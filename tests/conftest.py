"""Shared fixtures for Spark sessions and input data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from stockwright import InputFolder, build_session
from stockwright.catalog import get_query_registry
from tests.awkward_tables import generate_edge_case_tables
from tests.tables import values, write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spread(spark: SparkSession) -> SparkSession:
    """Return a session without partition coalescing or auto-broadcast, to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.session.timeZone", "America/Santiago")
    return session


@pytest.fixture(scope="session")
def samples_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(samples_dir: str) -> str:
    return f"{samples_dir}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(samples_dir: str) -> str:
    return f"{samples_dir}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def folder_of(spark: SparkSession, tmp_path: Path) -> Callable[..., InputFolder]:
    """Return an ``InputFolder`` factory that takes rows by table name. Omitted tables are empty."""
    counter = count()
    return lambda **tables: InputFolder(
        spark, write_tables(tmp_path / f"input-{next(counter)}", **tables)
    )


@pytest.fixture
def report(
    spark: SparkSession, folder_of: Callable[..., InputFolder]
) -> Callable[..., list]:
    """Return a helper that runs a named query on given tables and collects sorted column values."""
    # On tiny inputs, codegen and adaptive replanning take far longer than execution.
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.codegen.wholeStage", "false")
    session.conf.set("spark.sql.shuffle.partitions", "2")

    def run_query(name: str, columns: str = "", **tables: list[dict]) -> list:
        return values(
            get_query_registry()[name](session, folder_of(**tables).path),
            *columns.split(),
        )

    return run_query
