"""Tests for the command-line interface."""

import json
from pathlib import Path

import pytest
from assaykit.cli import analytics


@pytest.fixture
def connector(database, tmp_path):
    """Return the CLI arguments for connecting to the test database via Spark's JDBC data source."""
    options_path = tmp_path / "options.json"
    options_path.write_text(json.dumps({"url": database}))
    return "--format", "jdbc", "--options", options_path


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in analytics.QUERIES if f"`{name}`" not in readme] == []
