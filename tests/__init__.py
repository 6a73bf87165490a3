"""Tests of snapweave. ``TEST_DATA_DIR`` names the folder that holds the sample tables."""

import pytest

pytest.register_assert_rewrite("tests.compare", "tests.brute_force")
