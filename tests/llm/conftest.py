"""Fixtures for a larger dataset and for forcing small inputs through large-scale code paths."""

import os
from pathlib import Path

import pytest

from assaykit.operators.joins import BROADCAST_ROWS_SETTING
from assaykit.session import temporary_settings


@pytest.fixture(scope="session")
def larger_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture
def no_broadcasts(spark, large_scale):
    with temporary_settings(spark, {BROADCAST_ROWS_SETTING: -1}):
        yield
