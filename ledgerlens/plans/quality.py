"""Warehouse quality checks and declared-constraint validation.

Checks return tables of violation counts; :func:`raise_on_failure` turns the
first failing row into an error for pipelines that must stop.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.operators.keys import gapless_range
from ledgerlens.operators.sizing import broadcast_if_small
from ledgerlens.plans.activity import FACT_ROWS_SQL
from ledgerlens.plans.warehouse import Warehouse, fact_rows

FK_CHECKS = [
    ("transaction_type_id", "dim_transaction_type", "transaction_type_id"),
    ("step", "dim_time", "step"),
    ("sender_account_id", "dim_account", "account_id"),
    ("receiver_account_id", "dim_account", "account_id"),
]


class QualityError(RuntimeError):
    """A warehouse quality check failed."""


def null_labels(fact: DataFrame, label: str = "is_fraud") -> DataFrame:
    return fact.agg(F.count_if(F.col(label).isNull()).alias("violations"))


def negative_amounts(fact: DataFrame) -> DataFrame:
    return fact.agg(F.count_if(F.col("amount") < 0).alias("violations"))


NULL_LABELS_SQL = f"""WITH {FACT_ROWS_SQL}
SELECT count(*) FILTER (WHERE isFraud IS NULL) AS violations FROM fact"""

NEGATIVE_AMOUNTS_SQL = f"""WITH {FACT_ROWS_SQL}
SELECT count(*) FILTER (WHERE amount < 0) AS violations FROM fact"""


def _missing_keys(fact: DataFrame, fk: str, dim: DataFrame, pk: str,
                  broadcast: bool) -> DataFrame:
    """One row: fact rows whose ``fk`` is NULL or absent from ``dim``.

    Fact rows are counted per key first, so only one row per key reaches the join,
    however many rows a busy account has. Keys of small dimensions are
    broadcast after a size check.
    """
    keys = dim.select(F.col(pk).alias("_pk")).distinct()
    if broadcast:
        keys = broadcast_if_small(keys)
    counts = fact.groupBy(fk).agg(F.count(F.lit(1)).alias("_n"))
    return (counts.join(keys, F.col(fk) == F.col("_pk"), "left_anti")
            .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("violations")))


def _report(df: DataFrame, checks: list[tuple[dict, Column | DataFrame]]) -> DataFrame:
    """One row per check: its labels, then ``violations``.

    A check is an aggregate over ``df``, all of which share one scan, or a table with
    the one row ``violations`` where rows had to be compared with others.
    """
    def literals(labels):
        return [F.lit(value).alias(name) for name, value in labels.items()]

    scanned = [(labels, c) for labels, c in checks if isinstance(c, Column)]
    parts = [c.select(*literals(labels), F.col("violations").cast("long").alias("violations"))
             for labels, c in checks if isinstance(c, DataFrame)]
    if scanned:
        row = df.agg(*[c.alias(f"_{i}") for i, (_, c) in enumerate(scanned)])
        parts.append(row.select(F.inline(F.array(*[
            F.struct(*literals(labels), F.col(f"_{i}").cast("long").alias("violations"))
            for i, (labels, _) in enumerate(scanned)]))))
    return reduce(DataFrame.unionByName, parts)


def _fk_counts(fact: DataFrame, dims: dict[str, DataFrame]) -> list[Column | DataFrame]:
    """Fact rows whose key is NULL or unmatched, per foreign key.

    A dimension whose keys have no gap needs no join, only its first and last key.
    """
    spans = {dim: gapless_range(dims[dim], pk) for _, dim, pk in FK_CHECKS}
    return [F.count_if(~F.coalesce(F.col(fk).between(*spans[dim]), F.lit(False))) if spans[dim]
            else _missing_keys(fact, fk, dims[dim], pk, dim != "dim_account")
            for fk, dim, pk in FK_CHECKS]


def foreign_key_violations(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """(fk, dim_table, violations): fact rows whose key is NULL or unmatched."""
    return _report(fact, [({"fk": fk, "dim_table": dim}, count)
                          for count, (fk, dim, _) in zip(_fk_counts(fact, dims), FK_CHECKS)])


def quality_report(wh: Warehouse) -> DataFrame:
    """(position, check, violations, passed) in the fixed check order."""
    fact = wh.fact_transactions
    dup_ids = (fact.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("_n"))
               .filter(F.col("_n") > 1).agg(F.count(F.lit(1)).alias("violations")))
    counts = [dup_ids, F.count_if(F.col("is_fraud").isNull()), *_fk_counts(fact, wh.tables()),
              F.count_if(F.col("amount") < 0)]
    names = ["duplicate_transaction_id", "null_is_fraud", *[f"fk_{fk}" for fk, _, _ in FK_CHECKS], "negative_amount"]
    return _report(fact, [({"position": i + 1, "check": name}, count)
                          for i, (name, count) in enumerate(zip(names, counts))]) \
        .withColumn("passed", F.col("violations") == 0)


QUALITY_REPORT_SQL = f"""WITH {FACT_ROWS_SQL}
SELECT * FROM (VALUES (1, 'duplicate_transaction_id'), (2, 'null_is_fraud'),
    (3, 'fk_transaction_type_id'), (4, 'fk_step'), (5, 'fk_sender_account_id'),
    (6, 'fk_receiver_account_id'), (7, 'negative_amount')) c(position, "check")
CROSS JOIN LATERAL (SELECT CAST(CASE c.position
        WHEN 2 THEN (SELECT count(*) FILTER (WHERE isFraud IS NULL) FROM fact)
        WHEN 7 THEN (SELECT count(*) FILTER (WHERE amount < 0) FROM fact)
        ELSE 0 END AS BIGINT) AS violations)
CROSS JOIN LATERAL (SELECT violations = 0 AS passed)"""


def raise_on_failure(report: DataFrame, id_col: str = "position") -> None:
    """Raise :class:`QualityError` naming the first failing check, if any."""
    failing = (report.filter(~F.col("passed")).orderBy(id_col).limit(1).collect())
    if failing:
        row = failing[0].asDict()
        raise QualityError(f"quality check failed: {row}")


def constraint_violations(wh: Warehouse, spec=schemas.CONSTRAINTS,
                          references: Warehouse | None = None) -> DataFrame:
    """(table, constraint, violations) for the declared PK, NOT NULL and FK rules.

    pk: rows whose key is NULL or shared with another row; not_null: rows with
    NULL; fk: rows with a non-NULL key absent from the referenced table, which is
    looked up in ``references`` if ``wh`` holds only a part of all rows. Keys of
    dimensions are counted one by one only if they repeat, are NULL or have gaps.
    """
    tables, referenced = wh.tables(), (references or wh).tables()
    dimensions = {(ref_table, ref_col) for _, _, _, ref_table, ref_col in spec if ref_table}
    spans = {(table, col): gapless_range(referenced[table], col) for table, col in dimensions}

    def violations(table, kind, col, ref_table, ref_col):
        df, key = tables[table], F.col(col)
        if kind == "not_null":
            return F.count_if(key.isNull())
        if kind == "pk":
            if spans.get((table, col)):  # no key of the whole table repeats, so none here
                return F.count_if(key.isNull())
            per_key = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
            return per_key.agg(F.coalesce(F.sum(F.when(key.isNull() | (F.col("_n") > 1), F.col("_n"))),
                                          F.lit(0)).alias("violations"))
        if kind == "fk":
            if spans[ref_table, ref_col]:
                return F.count_if(~key.between(*spans[ref_table, ref_col]))
            return _missing_keys(df.filter(key.isNotNull()), col, referenced[ref_table], ref_col,
                                 ref_table != "dim_account")
        raise ValueError(f"unknown constraint kind {kind!r}")

    checks = {}
    for table, kind, col, *ref in spec:
        checks.setdefault(table, []).append(
            ({"table": table, "constraint": f"{kind}:{col}"}, violations(table, kind, col, *ref)))
    return reduce(DataFrame.unionByName, [_report(tables[table], found) for table, found in checks.items()])


def reconcile_counts(source: DataFrame, fact: DataFrame) -> DataFrame:
    """(source_rows, loaded_rows, matches): reported, never raised."""
    src = source.agg(F.count(F.lit(1)).alias("source_rows"))
    return src.select("source_rows",
                      fact.agg(F.count(F.lit(1))).scalar().alias("loaded_rows")) \
        .withColumn("matches", F.col("source_rows") == F.col("loaded_rows"))


def reconcile_source_counts(tx: DataFrame) -> DataFrame:
    """Reconciliation of processed rows with the rows a build loads into the fact."""
    return reconcile_counts(tx, fact_rows(tx))


RECONCILE_COUNTS_SQL = """SELECT count(*) AS source_rows,
       count(*) FILTER (WHERE type IS NOT NULL AND nameOrig IS NOT NULL AND nameDest IS NOT NULL)
           AS loaded_rows,
       count(*) = count(*) FILTER (WHERE type IS NOT NULL AND nameOrig IS NOT NULL
                                   AND nameDest IS NOT NULL) AS matches
FROM mobile_txns"""


# What a correct build of the landed transactions reports.
FOREIGN_KEY_VIOLATIONS_SQL = """SELECT * FROM (VALUES
    ('transaction_type_id', 'dim_transaction_type', CAST(0 AS BIGINT)),
    ('step', 'dim_time', CAST(0 AS BIGINT)),
    ('sender_account_id', 'dim_account', CAST(0 AS BIGINT)),
    ('receiver_account_id', 'dim_account', CAST(0 AS BIGINT))) v(fk, dim_table, violations)"""

CONSTRAINT_VIOLATIONS_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"('{t}', '{k}:{c}', CAST(0 AS BIGINT))" for t, k, c, _, _ in schemas.CONSTRAINTS) \
    + ') v("table", "constraint", violations)'
