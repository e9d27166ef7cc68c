"""Readers, ingestion and loads: round trips through files the tests write."""

from __future__ import annotations

import os
import tempfile

import pytest

from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.functions.columns import MissingColumnsError, snake_case_name
from ledgerlens.plans import complaints, macro
from ledgerlens.session import work_path
from ledgerlens.sources import complaints as complaint_sources
from ledgerlens.sources import files, manifest, series, transactions
from ledgerlens.sources.files import current_version

TX_HEADER = ("step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,oldbalanceDest,"
             "newbalanceDest,isFraud,isFlaggedFraud")


def _scratch():
    return tempfile.mkdtemp(prefix="ll-test-")


def test_snake_case_keeps_uneven_names():
    assert [snake_case_name(h) for h in TX_HEADER.split(",")] == schemas.TRANSACTION_COLUMNS


def test_transactions_csv_round_trip(spark):
    d = _scratch()
    src = os.path.join(d, "log.csv")
    with open(src, "w") as fh:
        fh.write(TX_HEADER + "\n")
        fh.write("1,PAYMENT,9.5,C1,10,0.5,M2,0,0,0,0\n")
        fh.write("2,,3,C1,1,1,,0,0,,0\n")              # missing type, receiver and label
        fh.write("2,transfer,-1, C3 ,1,1,C4,0,0,1,0\n")  # odd spelling, padded name
    raw = transactions.read_raw_transactions(spark, src, fmt="csv")
    dst = os.path.join(d, "processed")
    assert transactions.ingest_transactions(raw, dst) == 3
    back = spark.read.parquet(dst)
    assert back.columns == schemas.TRANSACTION_COLUMNS
    rows = sorted(back.collect(), key=lambda r: (r["step"], r["type"] or ""))
    assert rows[1]["type"] is None and rows[1]["name_dest"] is None
    assert rows[2]["name_orig"] == " C3 " and rows[2]["type"] == "transfer"
    t = transactions.transform_transactions(back).filter("step = 1").first()
    assert t["balance_drain"] == pytest.approx(10 - 0.5 - 9.5)
    assert transactions.transform_transactions(back).filter("step = 2 AND amount < 0") \
        .first()["log_amount"] is None


def test_rejects_report_first_reason(spark):
    rows = [
        (None, None, None, None, 0.0, 0.0, None, 0.0, 0.0, None, 0),
        (1, None, float("nan"), "C1", 0.0, 0.0, "C2", 0.0, 0.0, 0, 0),
        (1, None, 1.0, "C1", 0.0, 0.0, "C2", 0.0, 0.0, 0, 0),
        (1, "PAYMENT", -1.0, "C1", 0.0, 0.0, None, 0.0, 0.0, 0, 0),
        (1, "PAYMENT", -1.0, "C1", 0.0, 0.0, "C2", 0.0, 0.0, None, 0),
        (1, "PAYMENT", 1.0, "C1", 0.0, 0.0, "C2", 0.0, 0.0, None, 0),
        (1, "transfer", 1.0, " C1", 0.0, 0.0, "C2", 0.0, 0.0, 0, 0),
    ]
    tx = spark.createDataFrame(rows, schemas.RAW_TRANSACTIONS).toDF(*schemas.TRANSACTION_COLUMNS)
    d = _scratch()
    transactions.quarantine_transactions(tx, f"{d}/q", f"{d}/clean")
    reasons = sorted(r["reason"] for r in spark.read.parquet(f"{d}/q").collect())
    assert reasons == sorted(["null_step", "null_amount", "null_type", "null_name_dest",
                              "negative_amount", "null_is_fraud"])
    assert spark.read.parquet(f"{d}/clean").count() == 1


def _write_complaint_csv(path, header, rows):
    with open(path, "w") as fh:
        fh.write(",".join(header) + "\n")
        for r in rows:
            fh.write(",".join(r) + "\n")


def test_complaint_csv_keeps_records_whole_and_filters(spark):
    d = _scratch()
    header = ["Date received", "Product", "Sub-product", "Issue", "Company", "State",
              "Complaint ID", "Consumer complaint narrative", "Company response to consumer"]
    # made-up complaint text for the test, with a quoted line break and quotes
    rows = [
        ["2020-01-02", "CREDIT CARD", "", "Billing", "Bank A", "", "12.0",
         '"line one\nline two, with ""quotes"""', "Closed"],
        ["NA", "", "", "Fees", "Bank B", "NY", "13", "", "In progress"],
        ["3/4/19", "Checking or savings account", "", "Fees", "Bank B", "TX", "14", "short",
         "Closed"],
    ]
    _write_complaint_csv(f"{d}/export.csv", header, rows)
    raw = complaint_sources.read_complaint_export(spark, f"{d}/export.csv")
    assert raw.count() == 3
    kept = complaints.kept_complaints(raw)
    assert kept.count() == 2
    narrative = kept.filter(F.col("issue") == "Billing").first()["consumer complaint narrative"]
    assert narrative == 'line one\nline two, with "quotes"'
    typed = complaints.typed_complaints(kept).orderBy("complaint_id").collect()
    assert [r["complaint_id"] for r in typed] == [12, 14]
    assert str(typed[1]["date_received"]) == "2019-03-04"
    assert typed[0]["state"] == "" and typed[0]["resolution"] == "Closed"


def test_complaint_load_refuses_missing_columns(spark):
    df = spark.createDataFrame([("1", "Credit card")], "id string, product string")
    with pytest.raises(MissingColumnsError) as err:
        complaints.typed_complaints(df)
    message = str(err.value)
    for name in ("date_received", "issue", "company", "state", "resolution", "sub_product"):
        assert name in message


def test_complaint_load_publishes_only_valid_rows(spark):
    cols = ["complaint_id", "date_received", "product", "sub_product", "issue", "company",
            "state", "company_response_to_consumer"]
    good = spark.createDataFrame([("1", "2020-01-01", "Credit card", None, "x", "A", "CA", "Closed"),
                                  ("2.0", "1/2/2020", "Credit card", None, None, "A", None, None)],
                                 ", ".join(f"`{c}` string" for c in cols))
    root = _scratch()
    checks = {r["check"]: r["passed"] for r in complaint_sources.load_complaints(good, root).collect()}
    assert all(checks.values())
    published = current_version(spark, root)
    assert spark.read.parquet(f"{published}/complaints").count() == 2
    bad = good.unionByName(good.limit(1)).unionByName(
        spark.createDataFrame([("abc", None, "Credit card", None, "x", "A", "CA", "Closed")],
                              good.schema))
    out = {r["check"]: r["violations"] for r in complaint_sources.load_complaints(bad, root).collect()}
    assert out == {"null_complaint_id": 1, "duplicate_complaint_id": 1}
    assert current_version(spark, root) == published


def test_series_resolution(spark):
    a = spark.createDataFrame([("2020-01-01", "3.5"), ("2020-02-01", "."), ("bad", "1")],
                              "date string, UNEMPLOYMENT string")
    rows = macro.normalize_series(a, "unemployment_rate").collect()
    assert [(str(r["date"]), r["value"]) for r in rows] == [("2020-01-01", 3.5)]
    b = spark.createDataFrame([("x", "2020-01-01", "7")], "note string, obs string, Cpi string")
    assert macro.series_columns(b.columns, "cpi") == ("note", "Cpi")
    c = spark.createDataFrame([("2020-01-01",)], "DATE string")
    with pytest.raises(MissingColumnsError):
        macro.normalize_series(c, "usd_eur")


def test_series_store_and_manifest_failure(spark):
    d = _scratch()
    landed = {"UNRATE": spark.createDataFrame([("2020-01-01", "3.5"), ("2020-02-01", ".")],
                                              "observation_date string, UNRATE string"),
              "DEXUSEU": spark.createDataFrame([("2020-01-02", "1.1")],
                                               "observation_date string, DEXUSEU string")}
    counts = {r["series"]: r["n_rows"] for r in series.ingest_series(landed, f"{d}/s").collect()}
    assert counts == {"UNRATE": 2, "DEXUSEU": 1}
    assert sorted(files.list_dirs(spark, f"{d}/s")) == ["series=DEXUSEU", "series=UNRATE"]

    def broken():
        return transactions.ingest_transactions(
            transactions.read_raw_transactions(spark, f"{d}/missing.parquet"), f"{d}/t")

    out = {r["source"]: r for r in manifest.run_loads(
        spark, {"transactions": broken, "macro_series": lambda: 3}).collect()}
    assert out["transactions"]["status"] == "failed" and out["transactions"]["n_rows"] is None
    assert out["transactions"]["error"]
    assert out["macro_series"]["status"] == "ok" and out["macro_series"]["n_rows"] == 3


def test_loads_run_at_the_same_time_and_fail_apart(spark):
    from threading import Barrier

    from ledgerlens.sources import manifest
    together = Barrier(3, timeout=60)  # opens only if three loads wait at once

    def load(n):
        together.wait()
        return spark.range(n).count()

    def broken():
        together.wait()
        raise ValueError("no such source")

    got = manifest.run_loads(spark, {"a": lambda: load(5), "b": broken, "c": lambda: load(7)}).collect()
    assert [tuple(r) for r in got] == [("a", "ok", 5, None), ("b", "failed", None, "ValueError: no such source"),
                                       ("c", "ok", 7, None)]


def test_upsert_updates_inserts_and_sets_aside(spark):
    from ledgerlens.sources import complaints as source
    from ledgerlens.sources.files import read_published
    names = "complaint_id string, date_received string, product string, sub_product string, issue string, " \
            "company string, state string, company_response_to_consumer string"
    row = lambda ident, response, issue="i": (ident, "2024-01-02", "Credit card", None, issue, "A", None, response)
    before = spark.createDataFrame([row("1", "In progress"), row("2", "Closed"), row("3", "Closed")], names)
    export = spark.createDataFrame([row("1.0", "Closed"), row("1", "In progress"), row("2", "Closed"), row("4", "Closed"),
                                    row("4", "Closed"), row("PENDING", "In progress")], names)
    root = work_path(spark, "test-upsert")
    current = source.latest_per_complaint(source.typed_complaints(before))
    got = {r["complaint_id"]: (r["change"], r["resolution"]) for r in source.upsert_complaints(current, export, root).collect()}
    assert got == {1: ("updated", "Closed"), 2: ("unchanged", "Closed"), 3: ("unchanged", "Closed"), 4: ("inserted", "Closed")}
    assert read_published(spark, root, "complaints_without_id").count() == 1


def test_one_row_per_case_or_none(spark):
    from ledgerlens.plans import cases
    names = "complaint_id string, date_received string, product string, sub_product string, issue string, " \
            "company string, state string, company_response_to_consumer string"
    row = lambda ident, response, issue="i": (ident, None, "Credit card", None, issue, "A", None, response)
    rows = [row("1", "In progress"), row("1", "Closed"), row("1.0", "Closed"), row("2", "Closed"), row("2", None),
            row("3", "In progress"), row("3", "In progress"), row("4", "In progress"), row("4", "In progress", "j"),
            row(None, "Closed"), row("x", "Closed")]
    states = cases.case_states(spark.createDataFrame(rows, names))
    got = {r["complaint_id"]: (r["resolution"], r["n_rows"]) for r in cases.canonical_complaints(states).collect()}
    assert got == {1: ("Closed", 3), 3: ("In progress", 2)}
    assert states.agg({"n_rows": "sum"}).first()[0] == len(rows)
