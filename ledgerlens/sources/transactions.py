"""Transaction log ingestion, transformation and quarantine.

All three are single-stage scans: project, filter and write, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.functions.columns import snake_case_columns
from ledgerlens.sources.files import read_parquet, read_typed_csv, write_parquet



def reject_rules() -> list[tuple[str, F.Column]]:
    """Quarantine reasons, checked in this order; the first that holds is reported."""
    return [
        ("null_step", F.col("step").isNull()),
        ("null_amount", F.col("amount").isNull() | F.isnan("amount")),
        ("null_type", F.col("type").isNull()),
        ("null_name_orig", F.col("name_orig").isNull()),
        ("null_name_dest", F.col("name_dest").isNull()),
        ("negative_amount", F.col("amount") < 0),
        ("null_is_fraud", F.col("is_fraud").isNull()),
    ]


def read_raw_transactions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The landed log read with its explicit schema (Parquet or header CSV)."""
    if fmt == "csv":
        return read_typed_csv(spark, path, schemas.RAW_TRANSACTIONS)
    return read_parquet(spark, path, schemas.RAW_TRANSACTIONS)


def ingest_transactions(raw: DataFrame, dst: str) -> int:
    """Write the log with snake-case headers to ``dst``; every row kept.

    Returns the number of rows written, observed while writing.
    """
    from pyspark.sql import Observation
    obs = Observation("ingest_transactions")
    out = snake_case_columns(raw).observe(obs, F.count(F.lit(1)).alias("rows"))
    write_parquet(out, dst)
    return int(obs.get["rows"])


def transform_transactions(processed: DataFrame) -> DataFrame:
    """Add the residual drain ``old - new - amount`` and ``ln(1 + amount)``."""
    amount = F.col("amount").cast("double")
    return processed.withColumns({
        "amount": amount,
        "oldbalance_org": F.col("oldbalance_org").cast("double"),
        "newbalance_orig": F.col("newbalance_orig").cast("double"),
    }).withColumns({
        "balance_drain": F.col("oldbalance_org") - F.col("newbalance_orig") - F.col("amount"),
        "log_amount": F.when(F.col("amount") > -1, F.log1p("amount")),
    })


def reject_reason(rules=None) -> F.Column:
    expr = None
    for name, cond in reversed(rules if rules is not None else reject_rules()):
        expr = F.when(cond, F.lit(name)) if expr is None else F.when(cond, F.lit(name)).otherwise(expr)
    return expr


def split_rejects(processed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rejected rows with ``reason``, clean rows)."""
    tagged = processed.withColumn("reason", reject_reason())
    return (tagged.filter(F.col("reason").isNotNull()),
            tagged.filter(F.col("reason").isNull()).drop("reason"))


def quarantine_transactions(processed: DataFrame, quarantine_dst: str, clean_dst: str) -> None:
    """Write rejected rows (with reason) and the remaining clean rows."""
    rejected, clean = split_rejects(processed)
    write_parquet(rejected, quarantine_dst)
    write_parquet(clean, clean_dst)


RAW_TRANSACTION_REJECTS_SQL = """SELECT step, type, amount, nameOrig AS name_orig,
       oldbalanceOrg AS oldbalance_org, newbalanceOrig AS newbalance_orig, nameDest AS name_dest,
       oldbalanceDest AS oldbalance_dest, newbalanceDest AS newbalance_dest, isFraud AS is_fraud,
       isFlaggedFraud AS is_flagged_fraud,
       CASE WHEN step IS NULL THEN 'null_step'
            WHEN amount IS NULL OR isnan(amount) THEN 'null_amount'
            WHEN type IS NULL THEN 'null_type'
            WHEN nameOrig IS NULL THEN 'null_name_orig'
            WHEN nameDest IS NULL THEN 'null_name_dest'
            WHEN amount < 0 THEN 'negative_amount'
            WHEN isFraud IS NULL THEN 'null_is_fraud' END AS reason
FROM mobile_txns
WHERE step IS NULL OR amount IS NULL OR isnan(amount) OR type IS NULL OR nameOrig IS NULL
   OR nameDest IS NULL OR amount < 0 OR isFraud IS NULL"""

INGEST_TRANSACTIONS_SQL = """SELECT step, type, amount, nameOrig AS name_orig,
       oldbalanceOrg AS oldbalance_org, newbalanceOrig AS newbalance_orig, nameDest AS name_dest,
       oldbalanceDest AS oldbalance_dest, newbalanceDest AS newbalance_dest, isFraud AS is_fraud,
       isFlaggedFraud AS is_flagged_fraud FROM mobile_txns"""

TRANSFORM_TRANSACTIONS_SQL = """SELECT step, type, amount, nameOrig AS name_orig,
       oldbalanceOrg AS oldbalance_org, newbalanceOrig AS newbalance_orig, nameDest AS name_dest,
       oldbalanceDest AS oldbalance_dest, newbalanceDest AS newbalance_dest, isFraud AS is_fraud,
       isFlaggedFraud AS is_flagged_fraud,
       oldbalanceOrg - newbalanceOrig - amount AS balance_drain,
       CASE WHEN amount > -1 THEN ln(1 + amount) END AS log_amount FROM mobile_txns"""
