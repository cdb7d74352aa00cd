"""Fixtures for the corpus operator tests."""

import pytest


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    """Return the directory containing the sample corpus tables."""
    return str(data_root / "sf0.01")
