"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from fieldtally.session import build_session
from tests.odd_data import EdgeCaseGenerator
from tests.support import Contest, large_input_plans


@pytest.fixture(scope="session")
def spark():
    # Deliberately use a time zone far from UTC: results must not depend on the session time zone.
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.stage.maxConsecutiveAttempts": "20",
            "spark.driver.memory": "4g",
            # The suite runs thousands of jobs too short to benefit from the optimising JIT.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def contest(spark, tmp_path) -> Contest:
    """Create a contest with empty input tables."""
    return Contest(spark, tmp_path)


@pytest.fixture(scope="session")
def odd_contest(spark, tmp_path_factory) -> Contest:
    """Create a shared contest populated with edge-case rows. Tests must not add to it."""
    edge_case_contest = Contest(spark, tmp_path_factory.mktemp("odd"))
    for table, rows in EdgeCaseGenerator(seed=1).tables():
        edge_case_contest.add(table, rows)
    return edge_case_contest


@pytest.fixture
def as_if_large(spark):
    """Run a test with the query plans used for large inputs."""
    with large_input_plans(spark):
        yield
