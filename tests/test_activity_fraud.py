"""Activity and fraud analyses against DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest

from ledgerlens import jobs
from ledgerlens.plans import activity, fraud
from tests.oracle import assert_same, duckdb_frame

CASES = [
    (jobs.daily_volume, activity.DAILY_VOLUME_SQL),
    (jobs.daily_fraud, activity.DAILY_FRAUD_SQL),
    (jobs.daily_mean_amount, activity.DAILY_MEAN_AMOUNT_SQL),
    (jobs.monthly_volume, activity.MONTHLY_VOLUME_SQL),
    (jobs.step_type_totals, activity.STEP_TYPE_TOTALS_SQL),
    (jobs.amounts_by_type, activity.AMOUNTS_BY_TYPE_SQL),
    (jobs.top_receivers, activity.TOP_RECEIVERS_SQL),
    (jobs.account_daily_activity, activity.ACCOUNT_DAILY_ACTIVITY_SQL),
    (jobs.rolling_fraud_rate, activity.ROLLING_FRAUD_RATE_SQL),
    (jobs.fraud_by_type, fraud.FRAUD_BY_TYPE_SQL),
    (jobs.fraud_detail, fraud.FRAUD_DETAIL_SQL),
    (jobs.overall_fraud_rate, fraud.OVERALL_FRAUD_RATE_SQL),
    (jobs.fraud_rate_given_type, fraud.FRAUD_RATE_GIVEN_TYPE_SQL),
    (jobs.amount_stats_by_fraud, fraud.AMOUNT_STATS_BY_FRAUD_SQL),
    (jobs.fraud_zero_balance, fraud.FRAUD_ZERO_BALANCE_SQL),
    (jobs.drain_percentiles, fraud.DRAIN_PERCENTILES_SQL),
    (jobs.fraud_given_threshold, fraud.FRAUD_GIVEN_THRESHOLD_SQL),
    (jobs.drain_inconsistency, fraud.DRAIN_INCONSISTENCY_SQL),
    (jobs.balance_drain_values, fraud.BALANCE_DRAIN_VALUES_SQL),
    (jobs.balance_anomalies, fraud.BALANCE_ANOMALIES_SQL),
    (jobs.fraud_summary, fraud.FRAUD_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001, rel=1e-9, abs_tol=1e-6)


def _rank_ok(values, v, p, n, tol=0.001):
    below = sum(1 for x in values if x < v)
    upto = sum(1 for x in values if x <= v)
    return v in values and below <= (p + tol) * n and upto >= (p - tol) * n


def test_approx_quantiles_within_rank_error(spark, sf001):
    got = jobs.approx_amount_quantiles_by_type(spark, sf001).toPandas()
    raw = duckdb_frame("SELECT type, amount FROM mobile_txns WHERE type IS NOT NULL AND "
                       "nameOrig IS NOT NULL AND nameDest IS NOT NULL", sf001)
    assert len(got) == raw["type"].nunique()
    for rec in got.itertuples(index=False):
        values = raw.loc[raw["type"] == rec.transaction_type, "amount"].tolist()
        for col, p in (("p25", .25), ("p50", .5), ("p75", .75), ("p99", .99)):
            assert _rank_ok(values, getattr(rec, col), p, len(values))


def test_approx_drain_percentiles_within_rank_error(spark, sf001):
    got = jobs.approx_drain_percentiles(spark, sf001).first()
    raw = duckdb_frame("SELECT abs(oldbalanceOrg - newbalanceOrig) AS d FROM mobile_txns WHERE "
                       "type IS NOT NULL AND nameOrig IS NOT NULL AND nameDest IS NOT NULL",
                       sf001)["d"].dropna().tolist()
    for col, p in (("p75", .75), ("p90", .9), ("p95", .95), ("p99", .99)):
        assert _rank_ok(raw, got[col], p, len(raw))


def test_approx_distinct_senders_within_ten_percent(spark, sf001):
    got = {r.sim_day: r.distinct_senders
           for r in jobs.approx_distinct_senders_by_day(spark, sf001).collect()}
    want = duckdb_frame(
        "SELECT CAST(floor((step - 1) / 24) + 1 AS INTEGER) AS d, count(DISTINCT nameOrig) AS n "
        "FROM mobile_txns WHERE type IS NOT NULL AND nameOrig IS NOT NULL AND nameDest IS NOT "
        "NULL GROUP BY 1", sf001)
    assert set(got) == set(want["d"])
    for d, n in zip(want["d"], want["n"]):
        assert abs(got[d] - n) <= 0.1 * n
