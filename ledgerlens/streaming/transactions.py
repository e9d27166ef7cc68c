"""Streaming ingestion, per-step counters and fraud alerts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens import schemas
from ledgerlens.functions.columns import snake_case_columns
from ledgerlens.plans.warehouse import fact_rows
from ledgerlens.sources.files import list_dirs



def read_transaction_stream(spark: SparkSession, path: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed log as a stream of snake-case rows, read with its explicit schema.

    ``path`` is a folder of Parquet files or one Parquet file (then its folder is
    watched for that file name only).
    """
    reader = spark.readStream.schema(schemas.RAW_TRANSACTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, name = path.rstrip("/").rsplit("/", 1)
    if _is_file(spark, path):
        reader = reader.option("pathGlobFilter", name)
        stream = reader.parquet(folder)
    else:
        stream = reader.parquet(path)
    return snake_case_columns(stream)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def _start(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def ingest_stream(stream: DataFrame, dst: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Append the stream to the processed dataset; exactly once across restarts."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return _start(writer, available_now).start(dst)


def _versioned_batches(dst: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch rewrites the same folder, so replays stay idempotent.
        batch.write.mode("overwrite").parquet(f"{dst}/batch={batch_id:012d}")
    return write


def step_type_counter(stream: DataFrame, dst: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Running count, amount and fraud count per (step, type).

    No watermark: a late row still counts in its own step. Each micro-batch
    writes the groups it changed; :func:`latest_counts` reads the current totals.
    """
    counts = (fact_rows(stream).groupBy("step", "type")
              .agg(F.count(F.lit(1)).alias("transaction_count"),
                   F.sum("amount").alias("total_amount"),
                   F.count_if(F.col("is_fraud") == 1).alias("fraud_count")))
    writer = (counts.writeStream.outputMode("update").foreachBatch(_versioned_batches(dst))
              .option("checkpointLocation", checkpoint))
    return _start(writer, available_now).start()


def latest_by_key(spark: SparkSession, dst: str, keys: list[str]) -> DataFrame:
    """Newest value of every key across the update batches written to ``dst``."""
    if not list_dirs(spark, dst):
        raise FileNotFoundError(f"no update batches under {dst}")
    updates = spark.read.parquet(dst)
    values = [c for c in updates.columns if c not in keys and c != "batch"]
    latest = updates.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def alerting(stream: DataFrame) -> DataFrame:
    return stream.filter((F.col("is_fraud") == 1) | (F.col("is_flagged_fraud") == 1))


def fraud_alerts(stream: DataFrame, alerts_dst: str, counts_dst: str, checkpoint: str,
                 available_now: bool = True) -> list[StreamingQuery]:
    """Append one alert per distinct alerting row, and track its copy count.

    Copies are rows equal in all columns (NULL equal to NULL). The alert sink
    receives each distinct row once, however late its copies arrive; a second
    query keeps the number of copies per row.
    """
    cols = schemas.TRANSACTION_COLUMNS
    alerts = alerting(stream).dropDuplicates(cols)
    q1 = _start(alerts.writeStream.format("parquet").outputMode("append")
                .option("checkpointLocation", f"{checkpoint}/alerts"), available_now) \
        .start(alerts_dst)
    copies = alerting(stream).groupBy(*cols).agg(F.count(F.lit(1)).alias("n_copies"))
    q2 = _start(copies.writeStream.outputMode("update")
                .foreachBatch(_versioned_batches(counts_dst))
                .option("checkpointLocation", f"{checkpoint}/copies"), available_now).start()
    return [q1, q2]


def alerts_with_copies(spark: SparkSession, alerts_dst: str, counts_dst: str) -> DataFrame:
    cols = schemas.TRANSACTION_COLUMNS
    alerts = spark.read.parquet(alerts_dst)
    counts = latest_by_key(spark, counts_dst, cols)
    cond = reduce(lambda a, b: a & b, [alerts[c].eqNullSafe(counts[c]) for c in cols])
    return alerts.join(counts, cond).select(*[alerts[c] for c in cols], counts["n_copies"])


STREAM_STEP_TYPE_COUNTS_SQL = """SELECT step, type, count(*) AS transaction_count,
       sum(amount) AS total_amount, count(CASE WHEN isFraud = 1 THEN 1 END) AS fraud_count
FROM mobile_txns WHERE type IS NOT NULL AND nameOrig IS NOT NULL AND nameDest IS NOT NULL
GROUP BY step, type"""

STREAM_FRAUD_ALERTS_SQL = """SELECT step, type, amount, nameOrig AS name_orig,
       oldbalanceOrg AS oldbalance_org, newbalanceOrig AS newbalance_orig, nameDest AS name_dest,
       oldbalanceDest AS oldbalance_dest, newbalanceDest AS newbalance_dest, isFraud AS is_fraud,
       isFlaggedFraud AS is_flagged_fraud, count(*) AS n_copies
FROM mobile_txns WHERE isFraud = 1 OR isFlaggedFraud = 1
GROUP BY ALL"""
