"""Make the shared fixtures available to every test directory."""

import pytest

pytest.register_assert_rewrite("tests.support.rows")

pytest_plugins = ["tests.support.fixtures"]
