"""Physical plans: filters and column pruning reach the scan, no cartesian
products, no row-at-a-time Python, no unbounded single-partition windows."""

from __future__ import annotations

import pytest

from ledgerlens import jobs

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas")

JOBS = [jobs.daily_volume, jobs.daily_fraud, jobs.fraud_by_type, jobs.monthly_volume,
        jobs.step_type_totals, jobs.account_daily_activity, jobs.rolling_fraud_rate,
        jobs.top_receivers, jobs.transfer_cashout_chains, jobs.fraud_summary,
        jobs.fact_transactions, jobs.foreign_key_violations, jobs.warehouse_quality_report,
        jobs.log_amount_kde, jobs.drain_histogram, jobs.complaint_trend, jobs.top_issues,
        jobs.fx_vs_transfer, jobs.monthly_series_mean, jobs.balance_anomalies]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_forbidden_operators(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for op in FORBIDDEN:
        assert op not in plan, op


def test_fact_filter_and_pruning_reach_the_scan(spark, sf0001):
    plan = _plan(jobs.daily_fraud(spark, sf0001))
    pushed = plan[plan.index("PushedFilters: "):].split("]")[0]
    for f in ("IsNotNull(type)", "IsNotNull(nameOrig)", "IsNotNull(nameDest)",
              "EqualTo(isFraud,1)"):
        assert f in pushed, f
    schema = plan[plan.index("ReadSchema: "):].split("\n")[0]
    for unused in ("amount", "oldbalanceOrg", "newbalanceDest", "isFlaggedFraud"):
        assert unused not in schema


def test_complaint_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(jobs.issue_counts(spark, sf0001))
    schema = plan[plan.index("ReadSchema: "):].split("\n")[0]
    assert "consumer_complaint_narrative" not in schema
    assert "product" in schema and "issue" in schema


@pytest.mark.parametrize("job", [jobs.daily_volume, jobs.daily_mean_amount, jobs.monthly_volume,
                                 jobs.step_type_totals, jobs.fraud_by_type], ids=lambda j: j.__name__)
def test_type_ids_need_no_further_scan_of_the_log(spark, sf0001, job, monkeypatch):
    from ledgerlens.plans import activity
    stored = []
    store = activity.materialize
    monkeypatch.setattr(activity, "materialize", lambda df: stored.append(_plan(df)) or store(df))
    result = job(spark, sf0001)
    assert [plan.count("FileScan") for plan in stored] == [1]
    assert "FileScan" not in _plan(result)


def test_reports_agree_with_the_analyses_of_the_log(spark, sf0001):
    from pyspark.sql import functions as F

    from ledgerlens.plans.reports import CONTROL_COLUMNS
    rows = {r["report"]: r for r in jobs.analysis_reports(spark, sf0001).collect()}
    assert list(rows) == list(CONTROL_COLUMNS)
    for name, column in CONTROL_COLUMNS.items():
        n, total = getattr(jobs, name)(spark, sf0001).agg(F.count(F.lit(1)), F.sum(F.col(column).cast("double"))).first()
        assert rows[name]["n_rows"] == n
        assert rows[name]["control_total"] == pytest.approx(total, rel=1e-9)
