"""Running values in order, ranks of repeated values, and the analyses built on them."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from ledgerlens import jobs, schemas
from ledgerlens.operators import correlation, ordered, ranking
from ledgerlens.plans import accounts, fraud
from tests.conftest import data_root
from tests.oracle import assert_same, duckdb_frame

CASES = [(jobs.fraud_measure_separation, fraud.FRAUD_MEASURE_SEPARATION_SQL),
         (jobs.account_balance_continuity, accounts.ACCOUNT_BALANCE_CONTINUITY_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, folder):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} folder")
    assert_same(job(spark, path), sql, path, rel=1e-10, abs_tol=1e-9)


def transactions(spark, rows):
    """Rows of (step, type, amount, sender, old, new, receiver, old, new, fraud)."""
    kinds = ["int", "string", "double", "string", "double", "double", "string", "double", "double", "int", "int"]
    schema = ", ".join(f"{c} {k}" for c, k in zip(schemas.TRANSACTION_COLUMNS, kinds))
    return spark.createDataFrame([(*r, 0) for r in rows], schema)


def test_earlier_rows_cross_partitions(spark):
    rows = [(g, float(v), v % 5) for g in (None, "a", "b") for v in range(40)]
    df = spark.createDataFrame(rows, "g string, v double, n long")
    got = ordered.with_earlier(df, ["g"], "v", {"s": ("sum", "n"), "m": ("max", "n")}, partitions=7).collect()
    assert len(got) == len(rows)
    for r in got:
        before = [n for g, v, n in rows if g == r["g"] and v < r["v"]]
        assert (r["s"], r["m"]) == (sum(before), max(before, default=None))


def test_ranks_of_a_much_repeated_value_need_no_large_task(spark):
    values = [5.0] * 900 + [float(v % 37) for v in range(90)] + [None] * 10
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(5)
    got = ranking.average_ranks(df, "v", "r", small_limit=0, partitions=6).toPandas()
    want = pd.Series(values, dtype=float).rank(method="average")
    assert sorted(got["r"].dropna()) == sorted(want.dropna())
    assert set(got[got["v"] == 5.0]["r"]) == set(want[[v == 5.0 for v in values]])
    assert got["r"].isna().sum() == 10
    parts = ordered.stored_in_order(df.selectExpr("v", "monotonically_increasing_id() AS t"), ["v", "t"], 6)
    assert max(r["count"] for r in parts.groupBy("_part").count().collect()) < 400


def test_separation_by_hand(spark):
    tx = transactions(spark, [
        (1, "TRANSFER", 10.0, "a", 0.0, 0.0, "b", 0.0, 0.0, 0),
        (1, "TRANSFER", 20.0, "a", 0.0, 0.0, "b", 0.0, 0.0, 0),
        (2, "TRANSFER", 20.0, "a", 0.0, 0.0, "b", 0.0, 0.0, 1),
        (2, "TRANSFER", 30.0, "a", 0.0, 0.0, "b", 0.0, 0.0, 1),
        (2, "PAYMENT", 30.0, "a", 0.0, 0.0, "b", 0.0, 0.0, 0)])
    got = {r["measure"]: r for r in fraud.fraud_measure_separation(tx, partitions=3).collect()}
    assert len(got) == 8 and {r["transaction_type_name"] for r in got.values()} == {"TRANSFER"}
    assert got["amount"]["auc"] == 3.5 / 4
    assert got["oldbalanceOrg"]["auc"] == 0.5
    assert got["hour_of_day"]["auc"] == 1.0
    assert (got["amount"]["n_fraud"], got["amount"]["n_ordinary"]) == (2, 2)


def test_continuity_takes_the_closest_balances(spark):
    tx = transactions(spark, [
        (1, "PAYMENT", 1.0, "a", 9.0, 5.0, "m", 0.0, 0.0, 0),
        (1, "PAYMENT", 1.0, "a", 9.0, 7.0, "m", 0.0, 0.0, 0),
        (4, "PAYMENT", 1.0, "a", 7.0, 6.0, "n", 0.0, 0.0, 0),
        (5, "PAYMENT", 1.0, "a", 2.0, 1.0, "n", 3.0, 0.0, 0)])
    for parts in (1, 5):
        got = {tuple(r) for r in accounts.account_balance_continuity(tx, partitions=parts).collect()}
        assert got == {("a", 2, 1, 4.0), ("n", 1, 1, 3.0)}


def test_fit_distances_equal_direct_ones(spark, sf001):
    got = {r["comparison"]: (r["n_values"], r["distance"]) for r in jobs.log_normal_fit_test(spark, sf001).collect()}
    rows = duckdb_frame("""SELECT type, ln(1 + amount) AS y FROM mobile_txns WHERE type IN ('TRANSFER', 'CASH_OUT')
                           AND nameOrig IS NOT NULL AND nameDest IS NOT NULL AND amount > -1""", sf001)
    z = {t: np.sort(((g - g.mean()) / g.std(ddof=0)).to_numpy()) for t, g in rows.groupby("type")["y"]}
    for name, v in z.items():
        normal = np.array([math.erfc(-x / math.sqrt(2)) / 2 for x in v])
        at, before = np.searchsorted(v, v, "right") / len(v), np.searchsorted(v, v, "left") / len(v)
        assert got[name] == (len(v), pytest.approx(max(abs(at - normal).max(), abs(before - normal).max()), abs=1e-9))
    every = np.concatenate(list(z.values()))
    gap = abs(np.subtract(*[np.searchsorted(v, every, "right") / len(v) for v in z.values()])).max()
    assert got["TRANSFER vs CASH_OUT"] == (len(every), pytest.approx(gap, abs=1e-4))


def test_multiple_regression_equals_least_squares(spark):
    draw = np.random.default_rng(5)
    x = draw.normal(size=(30, 3)) * [1, 50, 0.01] + [4, 250, 1.1]
    y = x @ [2.0, -0.5, 300.0] + 7 + draw.normal(size=30)
    df = spark.createDataFrame([(*map(float, r), float(v)) for r, v in zip(x, y)] + [(1.0, None, 1.0, 1.0)],
                               "a double, b double, c double, y double")
    got = correlation.multiple_regression(df, "y", ["a", "b", "c"]).collect()
    full = np.column_stack([np.ones(30), x])
    beta, rest, _, _ = np.linalg.lstsq(full, y, rcond=None)
    errors = np.sqrt(np.diag(np.linalg.inv(full.T @ full)) * rest[0] / 26)
    assert [r["term"] for r in got] == ["intercept", "a", "b", "c"] and {r["n"] for r in got} == {30}
    assert [r["coefficient"] for r in got] == pytest.approx(list(beta), rel=1e-7)
    assert [r["std_error"] for r in got] == pytest.approx(list(errors), rel=1e-7)
    # One regressor: the same p-value as simple regression.
    one = correlation.multiple_regression(df, "y", ["b"]).collect()[1]
    simple = correlation.relationship_summary(df, "b", "y", "l").first()
    assert one["p_value"] == pytest.approx(np.float64(simple["ols_pvalue"]), rel=1e-6)


def test_dependent_terms_give_no_figures(spark):
    df = spark.createDataFrame([(float(i), 2.0 * i + 1, 3.0, float(i * i)) for i in range(9)],
                               "a double, b double, c double, y double")
    for terms in (["a", "b"], ["a", "c"]):
        got = correlation.multiple_regression(df, "y", terms).collect()
        assert all(r["n"] == 9 and r["coefficient"] is None and r["p_value"] is None for r in got)
    assert correlation.multiple_regression(df.limit(0), "y", ["a"]).count() == 2


def test_controlled_regression_has_eight_rows(spark, sf001):
    got = jobs.macro_controlled_regression(spark, sf001).collect()
    assert len({(r["outcome"], r["term"]) for r in got}) == len(got) == 8
    assert all(0 <= r["p_value"] <= 1 for r in got if r["p_value"] is not None)
