"""Complaint and macro analyses against DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest

from ledgerlens import jobs
from ledgerlens.plans import macro
from tests.oracle import duckdb_frame


def test_complaint_trend_order(spark, sf001):
    rows = jobs.complaint_trend(spark, sf001).collect()
    keys = [(r.product, r.month is None, r.month or 0) for r in rows]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1], str(k[2])))
