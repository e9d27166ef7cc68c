"""Streaming jobs stopped and restarted between input files."""

from __future__ import annotations

import tempfile

from ledgerlens import schemas
from ledgerlens.streaming import transactions as streams

FIRST = [
    (5, "TRANSFER", 100.0, "C1", 100.0, 0.0, "C2", 0.0, 0.0, 1, 0),
    (6, "CASH_OUT", 100.0, "C2", 100.0, 0.0, "C3", 0.0, 0.0, 1, 0),
    (7, "PAYMENT", 3.0, "C4", 10.0, 7.0, "M1", 0.0, 0.0, 0, 0),
    (7, None, 3.0, "C4", 10.0, 7.0, "M1", 0.0, 0.0, 0, 0),
]
SECOND = [
    (5, "TRANSFER", 100.0, "C1", 100.0, 0.0, "C2", 0.0, 0.0, 1, 0),   # re-delivered copy
    (2, "PAYMENT", 1.0, "C9", 5.0, 4.0, "M1", 0.0, 0.0, None, 0),     # late row
    (8, "TRANSFER", 300000.0, "C7", 3e5, 0.0, None, 0.0, 0.0, 0, 1),  # flagged, no receiver
]


def _landing(spark):
    d = tempfile.mkdtemp(prefix="ll-stream-")
    spark.createDataFrame(FIRST, schemas.RAW_TRANSACTIONS).coalesce(1) \
        .write.mode("overwrite").parquet(f"{d}/in/part1")
    return d


def _add_second(spark, d):
    spark.createDataFrame(SECOND, schemas.RAW_TRANSACTIONS).coalesce(1) \
        .write.mode("overwrite").parquet(f"{d}/in/part2")


def _run(query):
    query.awaitTermination()


def test_ingest_resumes_without_loss_or_repeats(spark):
    d = _landing(spark)
    stream = streams.read_transaction_stream(spark, f"{d}/in/*")
    _run(streams.ingest_stream(stream, f"{d}/out", f"{d}/ckpt"))
    assert spark.read.parquet(f"{d}/out").count() == 4
    _add_second(spark, d)
    _run(streams.ingest_stream(streams.read_transaction_stream(spark, f"{d}/in/*"),
                               f"{d}/out", f"{d}/ckpt"))
    _run(streams.ingest_stream(streams.read_transaction_stream(spark, f"{d}/in/*"),
                               f"{d}/out", f"{d}/ckpt"))
    out = spark.read.parquet(f"{d}/out")
    assert out.columns == schemas.TRANSACTION_COLUMNS
    assert sorted(map(tuple, out.collect()), key=str) == sorted(FIRST + SECOND, key=str)


def test_step_counts_count_late_rows_once(spark):
    d = _landing(spark)
    _run(streams.step_type_counter(streams.read_transaction_stream(spark, f"{d}/in/*"),
                                   f"{d}/upd", f"{d}/ckpt"))
    _add_second(spark, d)
    _run(streams.step_type_counter(streams.read_transaction_stream(spark, f"{d}/in/*"),
                                   f"{d}/upd", f"{d}/ckpt"))
    got = {(r["step"], r["type"]): (r["transaction_count"], r["fraud_count"])
           for r in streams.latest_by_key(spark, f"{d}/upd", ["step", "type"]).collect()}
    assert got == {(5, "TRANSFER"): (2, 2), (6, "CASH_OUT"): (1, 1), (7, "PAYMENT"): (1, 0),
                   (2, "PAYMENT"): (1, 0)}


def test_alerts_once_per_distinct_row(spark):
    d = _landing(spark)
    for q in streams.fraud_alerts(streams.read_transaction_stream(spark, f"{d}/in/*"),
                                  f"{d}/alerts", f"{d}/copies", f"{d}/ckpt"):
        _run(q)
    _add_second(spark, d)
    for q in streams.fraud_alerts(streams.read_transaction_stream(spark, f"{d}/in/*"),
                                  f"{d}/alerts", f"{d}/copies", f"{d}/ckpt"):
        _run(q)
    assert spark.read.parquet(f"{d}/alerts").count() == 3
    got = {(r["step"], r["name_orig"]): r["n_copies"]
           for r in streams.alerts_with_copies(spark, f"{d}/alerts", f"{d}/copies").collect()}
    assert got == {(5, "C1"): 2, (6, "C2"): 1, (8, "C7"): 1}
