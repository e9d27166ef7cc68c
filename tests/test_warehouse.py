"""Warehouse build, quality checks and the fraud metrics on a hand-computed log."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.plans import activity, build, fraud, quality, warehouse
from ledgerlens.session import materialize, work_path
from ledgerlens.sources.files import current_version, read_published, table_folders

# A small invented log whose results are worked out by hand.
HAND_ROWS = [
    (1, "PAYMENT", 100.0, "C1", 500.0, 400.0, "M1", 0.0, 0.0, 0, 0),
    (24, "TRANSFER", 400.0, "C1", 400.0, 0.0, "C2", 0.0, 0.0, 1, 0),
    (25, "CASH_OUT", 400.0, "C2", 400.0, 0.0, "C3", 50.0, 450.0, 1, 0),
    (25, "CASH_IN", 200.0, "C3", 450.0, 650.0, "C4", 900.0, 700.0, 0, 0),
    (168, "TRANSFER", 1000.0, "C4", 700.0, 700.0, "C1", 0.0, 0.0, 1, 1),
    (169, "CASH_OUT", 300.0, "C5", 0.0, 0.0, "C3", 650.0, 950.0, 0, 0),
    (169, "DEBIT", 0.0, "C3", 950.0, 950.0, "C5", 0.0, 0.0, 0, 0),
    (720, "PAYMENT", 900.0, "C3", 950.0, 50.0, "M1", 0.0, 0.0, 0, 0),
]


@pytest.fixture(scope="module")
def hand_tx(spark):
    raw = spark.createDataFrame(HAND_ROWS, schemas.RAW_TRANSACTIONS)
    return warehouse.processed_transactions(raw)


def test_dimensions(hand_tx):
    wh = warehouse.build_tables(hand_tx)
    assert wh.dim_transaction_type.count() == 5
    acc = {r["account_name"]: r["account_type_id"] for r in wh.dim_account.collect()}
    assert len(acc) == 6 and [k for k, v in acc.items() if v == 2] == ["M1"]
    t = {r["step"]: (r["sim_day"], r["sim_week"], r["hour_of_day"]) for r in wh.dim_time.collect()}
    assert t == {1: (1, 1, 0), 24: (1, 1, 23), 25: (2, 1, 0), 168: (7, 1, 23),
                 169: (8, 2, 0), 720: (30, 5, 23)}
    fact = wh.fact_transactions.join(wh.dim_transaction_type, "transaction_type_id").collect()
    drains = {(r["step"], r["transaction_type_name"]): r["balance_drain"] for r in fact}
    expected = [100, 400, 400, -200, 0, 0, 0, 900]
    assert drains == {(row[0], row[1]): d for row, d in zip(HAND_ROWS, expected)}
    # ids are ranks in key order: step first, then type text
    ordered = sorted(fact, key=lambda r: r["transaction_id"])
    assert [r["transaction_id"] for r in ordered] == list(range(1, 9))
    assert [(r["step"], r["transaction_type_name"]) for r in ordered] == sorted(drains)


def test_fraud_metrics(hand_tx):
    assert fraud.overall_fraud_rate(hand_tx).first()[0] == pytest.approx(37.5)
    by_type = {r[0]: r[1] for r in fraud.fraud_rate_given_type(hand_tx).collect()}
    assert by_type == {"TRANSFER": 100, "CASH_OUT": 50, "PAYMENT": 0, "CASH_IN": 0, "DEBIT": 0}
    stats = {r["is_fraud"]: (r["mean_amount"], r["median_amount"], r["p95"])
             for r in fraud.amount_stats_by_fraud(hand_tx).collect()}
    assert stats["fraud"] == pytest.approx((600, 400, 940))
    assert stats["non_fraud"] == pytest.approx((300, 200, 780))
    zero = fraud.fraud_zero_balance(hand_tx).first()
    assert zero[0] == pytest.approx(200 / 3) and zero[1] == pytest.approx(200 / 3)
    p = fraud.drain_percentiles(hand_tx).first()
    assert (p["p75"], p["p90"], p["p95"], p["p99"]) == pytest.approx((400, 550, 725, 865))
    cond = fraud.fraud_given_threshold(hand_tx).collect()
    assert len(cond) == 4 and all(r["p_fraud_given_threshold"] == 0 for r in cond)
    assert fraud.drain_inconsistency(hand_tx).first()[0] == pytest.approx(62.5)
    assert fraud.fraud_summary(hand_tx).count() == 14
    days = {r[0]: r[1] for r in activity.daily_fraud(hand_tx).collect()}
    assert days == {1: 1, 2: 1, 7: 1}
    anomalies = {r["amount"] for r in fraud.balance_anomalies(hand_tx).collect()}
    assert anomalies == {100.0, 200.0, 900.0}


def test_fraud_summary_edge_cases(spark):
    empty = warehouse.processed_transactions(spark.createDataFrame([], schemas.RAW_TRANSACTIONS))
    assert fraud.fraud_summary(empty).count() == 0
    no_fraud = warehouse.processed_transactions(spark.createDataFrame(
        [r[:9] + (0, 0) for r in HAND_ROWS], schemas.RAW_TRANSACTIONS))
    rows = {(r["metric"], r["group"]): r["value"] for r in fraud.fraud_summary(no_fraud).collect()}
    assert rows[("mean_amount_fraud", "fraud")] is None
    assert rows[("overall_fraud_rate", "overall")] == 0


def _faulty_warehouse(spark, hand_tx):
    wh = warehouse.build_tables(hand_tx)
    fact = wh.fact_transactions
    broken = fact.unionByName(fact.filter("transaction_id = 1")).withColumn(   # a repeated id
        "is_fraud", F.when(F.col("transaction_id") == 2, None).otherwise(F.col("is_fraud")))
    broken = broken.withColumn("amount", F.when(F.col("transaction_id") == 3, -5.0)
                               .otherwise(F.col("amount")))
    broken = broken.withColumn("sender_account_id", F.when(F.col("transaction_id") == 4, 999)
                               .otherwise(F.col("sender_account_id")))
    broken = broken.withColumn("step", F.when(F.col("transaction_id") == 5, None)
                               .otherwise(F.col("step")))
    return warehouse.Warehouse(wh.dim_transaction_type, wh.dim_account_type, wh.dim_account,
                               wh.dim_time, broken)


def test_dense_keys_are_checked_without_a_join(spark, hand_tx):
    wh = warehouse.build_tables(hand_tx)
    gaps = wh.dim_account.filter("account_id <> 2")
    lost = wh.fact_transactions.filter("sender_account_id = 2 OR receiver_account_id = 2").count()
    for accounts, joins, missing in ((wh.dim_account, False, 0), (gaps, True, lost)):
        dims = {**wh.tables(), "dim_account": accounts, "dim_time": spark.range(1, 1000).toDF("step")}
        report = quality.foreign_key_violations(materialize(wh.fact_transactions), dims)
        assert ("Join" in report._jdf.queryExecution().executedPlan().toString()) == joins
        assert sum(r["violations"] for r in report.collect()) == missing
    assert lost > 0


def test_quality_report_catches_every_fault(spark, hand_tx):
    wh = _faulty_warehouse(spark, hand_tx)
    report = {r["check"]: r["violations"] for r in quality.quality_report(wh).collect()}
    assert report == {"duplicate_transaction_id": 1, "null_is_fraud": 1,
                      "fk_transaction_type_id": 0, "fk_step": 1, "fk_sender_account_id": 1,
                      "fk_receiver_account_id": 0, "negative_amount": 1}
    with pytest.raises(quality.QualityError, match="duplicate_transaction_id"):
        quality.raise_on_failure(quality.quality_report(wh))
    fk = {r["fk"]: r["violations"] for r in
          quality.foreign_key_violations(wh.fact_transactions, wh.tables()).collect()}
    assert fk == {"transaction_type_id": 0, "step": 1, "sender_account_id": 1,
                  "receiver_account_id": 0}
    cv = {(r["table"], r["constraint"]): r["violations"]
          for r in quality.constraint_violations(wh).collect()}
    assert cv[("fact_transactions", "pk:transaction_id")] == 2
    assert cv[("fact_transactions", "not_null:step")] == 1
    assert cv[("fact_transactions", "fk:step")] == 0          # NULL keys pass fk rules
    assert cv[("fact_transactions", "fk:sender_account_id")] == 1
    assert sum(cv.values()) == 4


def test_build_publishes_and_failed_build_keeps_previous(spark, hand_tx):
    root = work_path(spark, "test-warehouse")
    result = build.build_warehouse(hand_tx, root)
    sizes = {r["table"]: r["n_rows"] for r in result.sizes.collect()}
    assert sizes == {"dim_transaction_type": 5, "dim_account_type": 2, "dim_account": 6,
                     "dim_time": 6, "fact_transactions": 8}
    assert current_version(spark, root) == result.version
    assert result.reconciliation.first()["matches"]
    again = build.build_warehouse(hand_tx, root)
    first = spark.read.parquet(f"{result.version}/fact_transactions").orderBy("transaction_id")
    second = spark.read.parquet(f"{again.version}/fact_transactions").orderBy("transaction_id")
    assert first.collect() == second.collect()
    bad_rows = HAND_ROWS + [(None, "PAYMENT", 5.0, "C9", 0.0, 0.0, "M1", 0.0, 0.0, 0, 0)]
    bad = warehouse.processed_transactions(spark.createDataFrame(bad_rows, schemas.RAW_TRANSACTIONS))
    with pytest.raises(build.WarehouseBuildError, match="not_null:step"):
        build.build_warehouse(bad, root)
    assert current_version(spark, root) == again.version


def test_null_keys_are_dropped_from_fact_and_reported(spark):
    rows = HAND_ROWS + [(3, None, 1.0, "C1", 0.0, 0.0, "C2", 0.0, 0.0, 0, 0),
                        (3, "PAYMENT", 1.0, "C1", 0.0, 0.0, None, 0.0, 0.0, 0, 0),
                        (3, "PAYMENT", 1.0, " C1 ", 0.0, 0.0, "M1", 0.0, 0.0, None, 0)]
    tx = warehouse.processed_transactions(spark.createDataFrame(rows, schemas.RAW_TRANSACTIONS))
    rec = quality.reconcile_source_counts(tx).first()
    assert (rec["source_rows"], rec["loaded_rows"], rec["matches"]) == (11, 9, False)
    wh = warehouse.build_tables(tx)
    assert wh.fact_transactions.count() == 9
    names = {r["account_name"] for r in wh.dim_account.collect()}
    assert None in names and " C1 " in names
    assert wh.dim_transaction_type.filter(F.col("transaction_type_name").isNull()).count() == 1


def test_account_merge_keeps_ids_and_is_idempotent(spark, hand_tx):
    early = hand_tx.filter(F.col("step") <= 25)
    late = hand_tx.filter(F.col("step") > 25)
    existing = warehouse.dim_account(early)
    before = {r["account_name"]: r["account_id"] for r in existing.collect()}
    root = work_path(spark, "test-dim-account")
    build.publish_dimension(existing, root)
    merged = build.merge_account_dimension(late, root)
    rows = {r["account_name"]: (r["account_id"], r["is_new"]) for r in merged.collect()}
    for name, ident in before.items():
        assert rows[name] == (ident, False)
    new_ids = sorted(i for i, is_new in rows.values() if is_new)
    assert new_ids == list(range(len(before) + 1, len(rows) + 1))
    version = current_version(spark, root)
    again = build.merge_account_dimension(late, root)
    assert current_version(spark, root) == version
    assert read_published(spark, root, "dim_account").columns == ["account_id", "account_name", "account_type_id"]
    assert again.filter("is_new").count() == 0
    assert {r["account_name"]: r["account_id"] for r in again.collect()} == \
        {k: v[0] for k, v in rows.items()}


def test_views_over_the_stored_warehouse(spark, hand_tx):
    from ledgerlens.plans import views
    root = work_path(spark, "test-sql")
    build.build_warehouse(hand_tx.filter("step < 100"), root)
    build.load_batch(hand_tx.filter("step >= 100"), root)
    cases = spark.createDataFrame([(1, "Credit card", "2024-01-05"), (2, "Credit card", "2024-01-09"), (3, "x", None)],
                                  "complaint_id long, product string, date_received string")
    cases.withColumn("date_received", F.col("date_received").cast("date")).write.parquet(f"{root}-complaints")
    folders = {t: table_folders(spark, current_version(spark, root), t) for t in schemas.WAREHOUSE_TABLES}
    folders["complaints"] = [f"{root}-complaints"]
    for database in (None, "test_ledger"):
        kinds = views.open_to_sql(spark, folders, database)
        place = f"{database}." if database else ""
        sizes = {r["name"]: r["n_rows"] for r in views.name_sizes(
            spark, {place + name: kind for name, kind in kinds.items()}).collect()}
        assert sizes == {place + k: v for k, v in {
            "dim_transaction_type": 5, "dim_account_type": 2, "dim_account": 6, "dim_time": 6, "fact_transactions": 8,
            "complaints": 3, "v_monthly_volume": 8, "v_fraud_by_type": 5, "v_monthly_complaints": 2,
            "v_balance_anomalies": 3}.items()}
        by_type = spark.sql(f"SELECT t.transaction_type_name, v.fraud_rate FROM {place}v_fraud_by_type v "
                            f"JOIN {place}dim_transaction_type t USING (transaction_type_id)").collect()
        assert {r[0]: r[1] for r in by_type}["CASH_OUT"] == 0.5
        assert {r[0] for r in spark.sql(f"SELECT sim_month FROM {place}v_monthly_volume").collect()} >= {1 / 30, 1.0}
    spark.sql("DROP DATABASE test_ledger CASCADE")


def test_orphans_and_report_order(spark, hand_tx):
    from ledgerlens.plans import views
    wh = warehouse.build_tables(hand_tx)
    assert views.orphan_rows(wh.fact_transactions, wh.dim_time, "step", "step").count() == 0
    report = views.sort_report(spark.createDataFrame([(2,), (None,), (1,)], "k int"), ["k"])
    assert [r[0] for r in report.collect()] == [1, 2, None]


def _by_name(spark, root):
    """The fact with names in place of ids, to compare builds that number differently."""
    wh = build.read_warehouse(spark, current_version(spark, root))
    assert wh.fact_transactions.select("transaction_id").distinct().count() == wh.fact_transactions.count()
    named = wh.fact_transactions.join(wh.dim_transaction_type, "transaction_type_id")
    for side in ("sender", "receiver"):
        names = wh.dim_account.select(F.col("account_id").alias(f"{side}_account_id"), F.col("account_name").alias(side))
        named = named.join(names, f"{side}_account_id")
    return sorted(map(str, named.drop("transaction_id", "transaction_type_id", "sender_account_id",
                                      "receiver_account_id").collect()))


def test_batch_load_adds_files_and_keeps_old_ones(spark, hand_tx):
    root, whole = work_path(spark, "test-load"), work_path(spark, "test-load-whole")
    extra = spark.createDataFrame([(800, None, 1.0, "C1", 0.0, 0.0, "C77", 0.0, 0.0, 0, 0)] + HAND_ROWS[-1:],
                                  schemas.RAW_TRANSACTIONS)
    late = hand_tx.filter("step > 25").unionByName(warehouse.processed_transactions(extra))
    build.build_warehouse(hand_tx.filter("step <= 25"), root)
    first = build.read_warehouse(spark, current_version(spark, root))
    before = {name: (set(t.inputFiles()), t.collect()) for name, t in first.tables().items()}
    growth = {r["table"]: tuple(r)[1:] for r in build.load_batch(late, root).collect()}
    assert growth == {"dim_transaction_type": (4, 2, 6), "dim_account_type": (2, 0, 2), "dim_account": (5, 2, 7),
                      "dim_time": (3, 4, 7), "fact_transactions": (4, 5, 9)}
    after = build.read_warehouse(spark, current_version(spark, root)).tables()
    for name, (files, rows) in before.items():
        assert files <= set(after[name].inputFiles())
        assert set(rows) <= set(after[name].collect())
    build.build_warehouse(hand_tx.unionByName(warehouse.processed_transactions(extra)), whole)
    assert _by_name(spark, root) == _by_name(spark, whole)
    version = current_version(spark, root)
    again = build.load_batch(late.repartition(3).orderBy("amount"), root).collect()
    assert current_version(spark, root) == version and {r["rows_added"] for r in again} == {0}
    bad = spark.createDataFrame([(None, "PAYMENT", 5.0, "C9", 0.0, 0.0, "M1", 0.0, 0.0, 0, 0)], schemas.RAW_TRANSACTIONS)
    with pytest.raises(build.WarehouseBuildError, match="not_null:step"):
        build.load_batch(warehouse.processed_transactions(bad), root)
    assert current_version(spark, root) == version


def test_checks_share_one_stored_build(spark, hand_tx):
    root = work_path(spark, "test-builds")
    one = build.stored_warehouse(hand_tx, root).fact_transactions.inputFiles()
    assert build.stored_warehouse(hand_tx.repartition(4), root).fact_transactions.inputFiles() == one
    assert build.stored_warehouse(hand_tx.limit(3), root).fact_transactions.inputFiles() != one


def test_both_readings_of_the_drain(hand_tx):
    # Off by more than the amount explains: old - new - amount is -400, -1000, -300 for three rows.
    residual = {"drain": "residual"}
    assert fraud.drain_inconsistency(hand_tx, **residual).first()[0] == pytest.approx(37.5)
    assert fraud.drain_inconsistency(hand_tx).first()[0] == pytest.approx(62.5)
    assert {r["amount"] for r in fraud.balance_anomalies(hand_tx, **residual).collect()} == {200.0, 300.0}
    assert fraud.drain_percentiles(hand_tx, {"top": 1.0}, **residual).first()["top"] == 1000
    above = fraud.fraud_given_threshold(hand_tx, {"half": 0.5}, **residual).first()
    assert (above["threshold_value"], above["p_fraud_given_threshold"]) == (0, pytest.approx(1 / 3))


def test_rules_on_a_hand_worked_log(hand_tx):
    got = {r["rule"]: tuple(r)[1:] for r in fraud.fraud_rule_backtest(hand_tx).collect()}
    assert got == {"flagged": (1, 1, 1.0, 1 / 3), "large_amount": (1, 1, 1.0, 1 / 3), "large_drain": (1, 0, 0.0, 0.0),
                   "emptied": (2, 2, 1.0, 2 / 3), "combined": (0, 0, None, 0.0)}
    none = {tuple(r)[1:] for r in fraud.fraud_rule_backtest(hand_tx.limit(0)).collect()}
    assert none == {(0, 0, None, None)}
