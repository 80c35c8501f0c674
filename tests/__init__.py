"""Tests for the citeweave library."""

import pytest

pytest.register_assert_rewrite("tests.support")
