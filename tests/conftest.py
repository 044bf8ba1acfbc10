"""Shared fixtures: a Spark session and warehouses with typical, edge-case and no reviews."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from review_aspects.operators.matching import MAX_BROADCAST_ENTRIES_KEY
from review_aspects.session import build_session, overridden
from tests.warehouse import make_edge_case_tables, write_warehouse


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # Use a non-UTC time zone to check that results do not depend on the session time zone.
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Shanghai",
            "spark.driver.memory": "4g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def ordinary(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_warehouse(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def no_reviews(tmp_path_factory) -> str:
    tables = make_edge_case_tables() | {
        "review_lines": [],
        "film_reviews": [],
        "tagged_clauses": [],
    }
    return write_warehouse(tmp_path_factory.mktemp("no_reviews"), **tables)


@pytest.fixture
def warehouse(request) -> str:
    """Return the warehouse fixture selected through indirect parametrization."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def without_broadcast(spark) -> Iterator[None]:
    """Disable dictionary broadcasting by setting the size threshold to zero."""
    with overridden(spark, {MAX_BROADCAST_ENTRIES_KEY: "0"}):
        yield


@pytest.fixture(params=["trie", "join"])
def either_strategy(request) -> None:
    if request.param == "join":
        request.getfixturevalue("without_broadcast")
