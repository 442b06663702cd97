"""Every job of skyledger.jobs runs over the smallest tables and returns the columns its users rely on."""

from __future__ import annotations

import inspect
import os

import pytest

from skyledger import jobs
from tests.conftest import data_root

NAMES = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_")
)


def _promised_columns() -> dict[str, str]:
    """Names and types per job; the results of models may gain columns and aren't listed."""
    with open(os.path.join(os.path.dirname(__file__), "columns.txt")) as lines:
        return dict(line.strip().split(": ", 1) for line in lines)


@pytest.mark.parametrize("name", NAMES)
def test_job_runs(spark, name):
    folder = os.path.join(data_root(), "sf0.001")
    df = getattr(jobs, name)(spark, folder)
    df.collect()
    columns = ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in df.schema)
    assert columns == _promised_columns().get(name, columns)
