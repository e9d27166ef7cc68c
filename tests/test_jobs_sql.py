"""Warehouse, ingestion, quality and distribution jobs against SQL, on the regular
tables and on the small copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from ledgerlens import jobs
from ledgerlens.plans import ( derived,
                               quality)
from tests.oracle import assert_same


DERIVED = [(jobs.complaint_flags, derived.COMPLAINT_FLAGS_SQL),
           (jobs.transaction_measures, derived.TRANSACTION_MEASURES_SQL)]


@pytest.mark.parametrize("job,sql", DERIVED, ids=[c[0].__name__ for c in DERIVED])
def test_derived_columns_match_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001, rel=1e-9, abs_tol=1e-12)
