"""Optional readings of the data: whole months, hour-based months, monthly means,
and rank ties in the top-issue report."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.functions.simtime import step_month
from ledgerlens.plans import activity, complaints, macro, warehouse


def _tx(spark, rows):
    return warehouse.processed_transactions(spark.createDataFrame(rows, schemas.RAW_TRANSACTIONS))


ROW = (1, "TRANSFER", 10.0, "C1", 10.0, 0.0, "C2", 0.0, 0.0, 0, 0)


def test_monthly_volume_fraction_and_whole_months(spark):
    rows = [(s,) + ROW[1:] for s in (1, 24 * 29 + 1, 24 * 30 + 1)]   # days 1, 30, 31
    tx = _tx(spark, rows)
    frac = sorted(r["sim_month"] for r in activity.monthly_volume(tx).collect())
    assert frac == [1 / 30, 1.0, 31 / 30]
    whole = sorted(r["sim_month"] for r in activity.monthly_volume(tx, whole_months=True).collect())
    assert whole == [1.0, 2.0]


def test_step_month_readings(spark):
    df = spark.createDataFrame([(1,), (2,), (745,)], "step int")
    by_month = [r[0] for r in df.select(step_month("step", "2019-01-01")).collect()]
    assert by_month == [dt.date(2019, 1, 1), dt.date(2019, 2, 1), dt.date(2081, 1, 1)]
    by_hour = [r[0] for r in df.select(step_month("step", "2019-01-01", "hour")).collect()]
    assert by_hour == [dt.date(2019, 1, 1), dt.date(2019, 1, 1), dt.date(2019, 2, 1)]


def test_fx_join_fans_out_or_averages(spark):
    tx = _tx(spark, [ROW, (2,) + ROW[1:]])
    fx = spark.createDataFrame([("2019-01-02", "1.1"), ("2019-01-03", "1.3"),
                                ("2019-01-04", "."), ("2019-02-01", "1.2")],
                               "observation_date string, DEXUSEU string")
    fan = macro.fx_vs_transfer(tx, fx).collect()
    assert len(fan) == 3
    mean = {r["month"]: r["usd_eur"] for r in macro.fx_vs_transfer(tx, fx, resample="mean").collect()}
    assert mean[dt.date(2019, 1, 1)] == pytest.approx(1.2) and mean[dt.date(2019, 2, 1)] == 1.2


def test_top_issues_keep_ties(spark):
    counts = {"a": 9, "b": 8, "c": 7, "d": 6, "e": 5, "f": 5, "g": 4}
    rows = [(issue, "Credit card") for issue, n in counts.items() for _ in range(n)]
    raw = spark.createDataFrame(rows, "issue string, product string")
    got = sorted((r["issue"], r["issue_rank"]) for r in complaints.top_issues(raw).collect())
    assert got == [("a", 1), ("b", 2), ("c", 3), ("d", 4), ("e", 5), ("f", 5)]


def test_issue_counts_treat_null_issue_as_blank(spark):
    raw = spark.createDataFrame([(None, "Credit card"), ("", "Credit card"),
                                 ("x", "credit card or prepaid card"), ("y", None)],
                                "issue string, product string")
    got = {(r["product"], r["issue"]): r["issue_count"]
           for r in complaints.issue_counts(raw).collect()}
    assert got == {("Credit card", ""): 2, ("credit card or prepaid card", "x"): 1}
    assert complaints.kept_complaints(raw).filter(F.col("product").isNull()).count() == 0
