"""Test helpers: table builders, plain-Python reference implementations and result comparisons."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
