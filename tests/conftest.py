"""Shared fixtures: one local Spark session for the whole run."""

from __future__ import annotations

import os
import sys

import pytest

HERE = os.path.dirname(os.path.abspath(__file__))
ROOT = os.path.dirname(HERE)
for p in (ROOT, HERE):
    if p not in sys.path:
        sys.path.insert(0, p)

from support import data_dir, duck, make_spark  # noqa: E402,F401


@pytest.fixture(scope="session")
def spark():
    session = make_spark()
    yield session
    session.stop()
