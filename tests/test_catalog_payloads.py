"""Catalog payloads over the test tables: valid compact JSON, order rules, and the legacy style."""

from __future__ import annotations

import json
import os

from skyledger import jobs
from skyledger.plans.catalog import REPORTS
from tests.conftest import data_root


def test_payloads_are_compact_json_in_order(spark):
    folder = os.path.join(data_root(), "sf0.01")
    payloads = dict(jobs.report_catalog(spark, folder).collect())
    legacy = dict(jobs.legacy_report_payloads(spark, folder).collect())
    assert list(payloads) and set(payloads) == {r.key for r in REPORTS}
    for spec in REPORTS:
        text = payloads[spec.key]
        value = json.loads(text)
        assert json.dumps(value, ensure_ascii=False, separators=(",", ":")) == text
        assert legacy[spec.key] == text.replace('"', "'")
        if spec.sort is None:
            assert isinstance(value, dict)
            continue
        assert isinstance(value, list)
        first, descending = spec.sort[0]
        keys = [item.get(first) for item in value]
        if descending:
            assert keys == sorted(keys, reverse=True)
        else:
            present = [k for k in keys if k is not None]
            assert present == sorted(present) and keys[: len(present)] == present
