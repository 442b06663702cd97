"""The command line runs a single query and writes its result as Parquet."""

from __future__ import annotations

import os
import tempfile

from skyledger.__main__ import main
from tests.conftest import data_root


def test_query_command_writes_parquet(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "out")
    main(["query", "trip_type_mix", "--folder", os.path.join(data_root(), "sf0.001"), "--output", out])
    rows = spark.read.parquet(out).collect()
    assert {r.triptype for r in rows} <= {"OW", "RT"} and rows
