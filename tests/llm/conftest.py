"""Fixtures for the training-data operator tests."""

from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def small_dir(sample_dir) -> str:
    return str(Path(sample_dir).with_name("sf0.001"))
