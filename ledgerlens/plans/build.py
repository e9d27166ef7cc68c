"""Build, validate and publish the warehouse, and load batches into it.

The build writes the dimensions first and reads them back, so the fact is
keyed by the ids that were actually stored. All five tables go into a new
version folder; the declared constraints are checked on the written tables and
the version is published only when none is violated. A failed build therefore
leaves the previously published warehouse as the one readers see.

A batch is loaded without rewriting anything: a new version lists the files of the
one before and adds files with the batch's new dimension rows and facts. Ids are dense,
so the row counts kept with each version tell where new ids start.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.operators.keys import dense_ids
from ledgerlens.plans import quality
from ledgerlens.plans.warehouse import (TYPE_DIM_SMALL_LIMIT, Warehouse, account_names, account_type_of, dim_account,
                                        dim_account_type, dim_time, dim_transaction_type,
                                        fact_transactions)
from ledgerlens.sources.files import (current_version, list_dirs, new_version, publish, read_published,
                                      read_record, table_folders, write_parquet, write_record)

log = logging.getLogger(__name__)

DIMENSIONS = ["dim_transaction_type", "dim_account_type", "dim_account", "dim_time"]


class WarehouseBuildError(RuntimeError):
    """Declared constraints were violated; the build was not published."""


@dataclass
class BuildResult:
    version: str
    sizes: DataFrame          # (table, n_rows)
    reconciliation: DataFrame  # (source_rows, loaded_rows, matches)
    violations: DataFrame     # (table, constraint, violations)


def read_warehouse(spark, version: str) -> Warehouse:
    return Warehouse(**{t: spark.read.parquet(*table_folders(spark, version, t))
                        for t in schemas.WAREHOUSE_TABLES})


def row_digest(tx: DataFrame) -> str:
    """A text that tells sets of transactions apart, whatever the order of their rows."""
    values = [F.col(c) for c in schemas.TRANSACTION_COLUMNS]
    values += [F.col(c).isNull() for c in schemas.TRANSACTION_COLUMNS]
    sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(38,0)")) for seed in (1, 2)]
    return "/".join(str(v) for v in tx.agg(F.count(F.lit(1)), *sums).first())


def write_tables(tx: DataFrame, version: str) -> Warehouse:
    """Write the dimensions, then the fact keyed by the stored dimensions, into
    ``version``, and a record of them; return the five tables as read back (nothing
    is published)."""
    spark = tx.sparkSession
    dimensions = {"dim_transaction_type": dim_transaction_type(tx),
                  "dim_account_type": dim_account_type(spark),
                  "dim_account": dim_account(tx),
                  "dim_time": dim_time(tx)}
    for name in DIMENSIONS:
        write_parquet(dimensions[name], f"{version}/{name}")
    types = spark.read.parquet(f"{version}/dim_transaction_type")
    accounts = spark.read.parquet(f"{version}/dim_account")
    write_parquet(fact_transactions(tx, types, accounts), f"{version}/fact_transactions")
    name = version.rsplit("/", 1)[1]
    write_record(spark, version, {
        "tables": {t: [f"{name}/{t}"] for t in schemas.WAREHOUSE_TABLES},
        "rows": {t: spark.read.parquet(f"{version}/{t}").count() for t in schemas.WAREHOUSE_TABLES},
        "batches": [row_digest(tx)]})
    return read_warehouse(spark, version)


def stored_warehouse(tx: DataFrame, root: str) -> Warehouse:
    """The newest build of exactly these transactions under ``root``, published or
    not; written first if there is none. Checks and reports share it."""
    spark, digest = tx.sparkSession, row_digest(tx)
    for name in reversed(list_dirs(spark, root)):
        record = read_record(spark, f"{root}/{name}")
        if record is not None and record["batches"] == [digest]:
            return read_warehouse(spark, f"{root}/{name}")
    return write_tables(tx, new_version(root))


def _fail_if_violated(rows: list) -> None:
    failing = [r for r in rows if r["violations"]]
    if failing:
        raise WarehouseBuildError(
            "warehouse not published; violated: "
            + ", ".join(f"{r['table']} {r['constraint']}={r['violations']}" for r in failing))


def build_warehouse(tx: DataFrame, root: str) -> BuildResult:
    """Rebuild all tables from processed transactions into a new version of ``root``."""
    spark = tx.sparkSession
    version = new_version(root)
    written = write_tables(tx, version)
    violations = quality.constraint_violations(written)
    rows = violations.collect()
    _fail_if_violated(rows)
    publish(spark, version)
    sizes = spark.createDataFrame(list(read_record(spark, version)["rows"].items()), "table string, n_rows long")
    reconciliation = quality.reconcile_counts(tx, written.fact_transactions)
    compared = reconciliation.first()
    log.info("%s: %d input rows, %d loaded", version, compared["source_rows"], compared["loaded_rows"])
    return BuildResult(version=version, sizes=sizes,
                       reconciliation=spark.createDataFrame([compared], reconciliation.schema),
                       violations=spark.createDataFrame(rows, violations.schema))


BUILD_WAREHOUSE_SQL = """SELECT 'dim_transaction_type' AS "table", count(DISTINCT coalesce(type, '\x00null')) AS n_rows
FROM mobile_txns
UNION ALL SELECT 'dim_account_type', 2
UNION ALL SELECT 'dim_account', count(*) FROM (
    SELECT nameOrig AS n FROM mobile_txns UNION SELECT nameDest FROM mobile_txns)
UNION ALL SELECT 'dim_time', count(DISTINCT step) FROM mobile_txns
UNION ALL SELECT 'fact_transactions', count(*) FROM mobile_txns
    WHERE type IS NOT NULL AND nameOrig IS NOT NULL AND nameDest IS NOT NULL"""


def new_accounts(existing: DataFrame, batch_tx: DataFrame, first_id) -> DataFrame:
    """Accounts of the batch that ``existing`` lacks, numbered from ``first_id`` on.

    Names compare as exact text with NULL equal to NULL.
    """
    names = account_names(batch_tx)
    known = existing.select(F.col("account_name").alias("_known"))
    new = names.join(known, names["account_name"].eqNullSafe(known["_known"]), "left_anti")
    return dense_ids(new, ["account_name"], "_seq", start=0).select(
        (first_id + F.col("_seq")).cast("long").alias("account_id"), "account_name",
        account_type_of("account_name").alias("account_type_id"))


def merge_accounts(existing: DataFrame, batch_tx: DataFrame) -> DataFrame:
    """Existing accounts keep their ids; names new in the batch get ids after them.

    Output columns: account_id, account_name, account_type_id, is_new. Merging a batch
    whose names are all present adds nothing.
    """
    top = existing.agg(F.coalesce(F.max("account_id"), F.lit(0)).alias("_k")).scalar()
    kept = existing.select("account_id", "account_name", "account_type_id",
                           F.lit(False).alias("is_new"))
    return kept.unionByName(new_accounts(existing, batch_tx, top + 1).withColumn("is_new", F.lit(True)))


def merge_account_dimension(batch_tx: DataFrame, dim_root: str) -> DataFrame:
    """Merge ``batch_tx`` into the account dimension published under ``dim_root``.

    A batch with new names publishes a new version in place of the old one; a batch
    without any leaves the stored dimension as it is. Returns the stored rows with
    ``is_new``, which is not part of the table.
    """
    spark = batch_tx.sparkSession
    existing = read_published(spark, dim_root, "dim_account")
    merged = merge_accounts(existing, batch_tx)
    known = existing.agg(F.coalesce(F.max("account_id"), F.lit(0))).first()[0]
    if merged.filter("is_new").limit(1).count():
        publish_dimension(merged.drop("is_new"), dim_root)
    return read_published(spark, dim_root, "dim_account").withColumn("is_new", F.col("account_id") > known)


def publish_dimension(accounts: DataFrame, dim_root: str) -> None:
    """Write an account dimension and make it the one that readers of ``dim_root`` see."""
    version = new_version(dim_root)
    write_parquet(accounts, f"{version}/dim_account")
    publish(accounts.sparkSession, version)


def _growth(spark, before: dict[str, int], added: dict[str, int]) -> DataFrame:
    rows = [(t, before[t], added.get(t, 0), before[t] + added.get(t, 0)) for t in schemas.WAREHOUSE_TABLES]
    return spark.createDataFrame(rows, "table string, rows_before long, rows_added long, rows_after long")


def load_batch(batch: DataFrame, root: str) -> DataFrame:
    """Add processed transactions to the warehouse published under ``root``.

    Dimensions gain the values they lack, with ids after the largest old one, and the
    fact gains the batch's rows. Files of earlier versions stay as they are. The added
    rows must meet the declared constraints; then all five tables change at once. A
    batch that was loaded before, in whatever row order, adds nothing. Returns (table,
    rows_before, rows_added, rows_after).
    """
    spark = batch.sparkSession
    base = current_version(spark, root)
    if base is None:
        raise FileNotFoundError(f"nothing published under {root}")
    record, digest = read_record(spark, base), row_digest(batch)
    before = record["rows"]
    if digest in record["batches"]:
        return _growth(spark, before, {})

    old, version = read_warehouse(spark, base), new_version(root)
    added: dict[str, DataFrame] = {"dim_account_type": old.dim_account_type.limit(0)}

    def merged(name: str, new: DataFrame) -> DataFrame:
        """Store the new rows of a table and return them below the old ones."""
        write_parquet(new, f"{version}/{name}")
        added[name] = spark.read.parquet(f"{version}/{name}")
        return getattr(old, name).unionByName(added[name])

    known = old.dim_transaction_type.select(F.col("transaction_type_name").alias("_known"))
    types = batch.select(F.col("type").alias("transaction_type_name")).distinct()
    types = types.join(known, F.col("transaction_type_name").eqNullSafe(F.col("_known")), "left_anti")
    types = merged("dim_transaction_type", dense_ids(
        types, ["transaction_type_name"], "transaction_type_id", start=before["dim_transaction_type"] + 1,
        small_limit=TYPE_DIM_SMALL_LIMIT).select(F.col("transaction_type_id").cast("int"), "transaction_type_name"))
    accounts = merged("dim_account", new_accounts(old.dim_account, batch, before["dim_account"] + 1))
    time = merged("dim_time", dim_time(batch).join(old.dim_time.select("step"), "step", "left_anti"))
    fact = merged("fact_transactions", fact_transactions(batch, types, accounts, before["fact_transactions"] + 1))

    whole = Warehouse(types, old.dim_account_type, accounts, time, fact)
    _fail_if_violated(quality.constraint_violations(Warehouse(**added), references=whole).collect()
                      + _taken_keys(added, old, before))
    counts = {name: rows.count() for name, rows in added.items()}
    name = version.rsplit("/", 1)[1]
    write_record(spark, version, {
        "tables": {t: folders + ([f"{name}/{t}"] if counts[t] else []) for t, folders in record["tables"].items()},
        "rows": {t: n + counts[t] for t, n in before.items()},
        "batches": [*record["batches"], digest]})
    if current_version(spark, root) != base:
        raise WarehouseBuildError("warehouse not published: another load finished first; load the batch again")
    publish(spark, version)
    return _growth(spark, before, counts)


def _taken_keys(added: dict[str, DataFrame], old: Warehouse, before: dict[str, int]) -> list[dict]:
    """Primary keys of added rows that an old row has already."""
    found = []
    for table, kind, key, _, _ in schemas.CONSTRAINTS:
        if kind == "pk" and key == "step":
            taken = added[table].join(getattr(old, table), key, "left_semi")
        elif kind == "pk":
            taken = added[table].filter(F.col(key) <= before[table])
        else:
            continue
        found.append({"table": table, "constraint": f"pk:{key}", "violations": taken.count()})
    return found


WAREHOUSE_INCREMENTAL_LOAD_SQL = """WITH old AS (SELECT * FROM mobile_txns WHERE step <= 372),
new AS (SELECT * FROM mobile_txns WHERE step > 372),
sizes AS (
    SELECT 'dim_transaction_type' AS "table",
           (SELECT count(*) FROM (SELECT DISTINCT type FROM old)) AS rows_before,
           (SELECT count(*) FROM (SELECT type FROM new EXCEPT SELECT type FROM old)) AS rows_added
    UNION ALL SELECT 'dim_account_type', 2, 0
    UNION ALL SELECT 'dim_account',
           (SELECT count(*) FROM (SELECT nameOrig FROM old UNION SELECT nameDest FROM old)),
           (SELECT count(*) FROM ((SELECT nameOrig FROM new UNION SELECT nameDest FROM new)
                                  EXCEPT (SELECT nameOrig FROM old UNION SELECT nameDest FROM old)))
    UNION ALL SELECT 'dim_time', (SELECT count(DISTINCT step) FROM old),
           (SELECT count(*) FROM (SELECT step FROM new EXCEPT SELECT step FROM old))
    UNION ALL SELECT 'fact_transactions',
           (SELECT count(*) FROM old WHERE type IS NOT NULL AND nameOrig IS NOT NULL AND nameDest IS NOT NULL),
           (SELECT count(*) FROM new WHERE type IS NOT NULL AND nameOrig IS NOT NULL AND nameDest IS NOT NULL))
SELECT *, rows_before + rows_added AS rows_after FROM sizes"""
