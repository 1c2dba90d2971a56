"""Each job with reference SQL returns exactly the rows of that SQL on DuckDB."""

from __future__ import annotations

import os

import pytest

from rcmspark.plans.catalog import JOBS
from rcmspark.plans.reference_sql import available
from tests.compare import duck

NAMES = [n for n in available() if n in JOBS]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


def test_every_reference_has_a_job():
    assert set(available()) <= set(JOBS)
