"""Complaint export ingestion and the typed complaints table reload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans.cases import canonical_complaints
from ledgerlens.plans.complaints import complaint_checks, kept_complaints, typed_complaints
from ledgerlens.sources.files import (new_version, publish, read_string_csv, write_parquet)


def read_complaint_export(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """The export as text: CSV records stay whole across quoted line breaks."""
    if fmt == "csv":
        return read_string_csv(spark, path)
    df = spark.read.parquet(path)
    return df.select(*[F.col(c).cast("string") for c in df.columns])


def ingest_complaints(raw: DataFrame, dst: str) -> int:
    """Write the kept complaints (lower-cased headers, rows unchanged) to ``dst``.

    Returns the number of rows kept, observed while writing.
    """
    from pyspark.sql import Observation
    obs = Observation("ingest_complaints")
    out = kept_complaints(raw).observe(obs, F.count(F.lit(1)).alias("rows"))
    write_parquet(out, dst)
    return int(obs.get["rows"])


def load_complaints(processed: DataFrame, table_root: str) -> DataFrame:
    """Validate processed complaints; publish the typed table only if all pass.

    The typed rows are written to a new version folder and published only when
    both checks pass, so a failing load leaves the previous table in place.
    Returns the (check, violations, passed) rows.
    """
    typed = typed_complaints(processed)
    checks = complaint_checks(typed)
    rows = checks.collect()
    if all(r["passed"] for r in rows):
        spark = processed.sparkSession
        version = new_version(table_root)
        write_parquet(typed, f"{version}/complaints")
        publish(spark, version)
    return processed.sparkSession.createDataFrame(rows, checks.schema)


IN_PROGRESS = "In progress"
COMPLAINT_COLUMNS = ["complaint_id", "date_received", "product", "sub_product", "issue",
                     "company", "state", "resolution"]


def latest_per_complaint(typed: DataFrame) -> DataFrame:
    """One row per complaint id: the record furthest along.

    A closed response beats ``In progress`` (an older export of the same case);
    then the later receipt date wins; remaining ties take the largest record, so
    the choice does not depend on row order. Rows without an id are left out.
    """
    typed = typed.filter(F.col("complaint_id").isNotNull())
    record = F.struct(*[F.col(c) for c in COMPLAINT_COLUMNS])
    rank = F.struct((F.col("resolution") != IN_PROGRESS).alias("_closed"),
                    F.col("date_received").alias("_date"), record.alias("_rec"))
    best = typed.groupBy("complaint_id").agg(F.max_by(record, rank).alias("_best"))
    return best.select(*[F.col(f"_best.{c}").alias(c) for c in COMPLAINT_COLUMNS])


def upsert_complaints(current: DataFrame, export: DataFrame, table_root: str) -> DataFrame:
    """Merge a processed export into the complaints table and publish the result.

    Complaints whose id already exists take the export's record (``updated``,
    or ``unchanged`` when the record is identical); new ids are ``inserted``;
    complaints absent from the export stay as they are (``unchanged``). Export rows
    without a usable id (``PENDING``, say) cannot be keyed; they are set aside in the
    table ``complaints_without_id`` of the same version. The merged table is written to
    a new version of ``table_root`` and published; the returned frame reads it back with
    the ``change`` of every row.
    """
    spark = export.sparkSession
    typed = typed_complaints(export)
    version = new_version(table_root)
    write_parquet(typed.filter(F.col("complaint_id").isNull()), f"{version}/complaints_without_id")
    record = F.struct(*[F.col(c) for c in COMPLAINT_COLUMNS])
    old = current.select("complaint_id", record.alias("_old"))
    new = latest_per_complaint(typed).select("complaint_id", record.alias("_new"))
    change = (F.when(F.col("_old").isNull(), "inserted")
              .when(F.col("_new").isNull() | F.col("_old").eqNullSafe(F.col("_new")), "unchanged").otherwise("updated"))
    merged = (old.join(new, "complaint_id", "full").withColumn("change", change)
              .withColumn("_row", F.coalesce("_new", "_old")).select("_row.*", "change"))
    write_parquet(merged, f"{version}/complaints")
    publish(spark, version)
    return spark.read.parquet(f"{version}/complaints")


def publish_cases(states: DataFrame, table_root: str) -> DataFrame:
    """Replace the complaints table with the accepted rows of ``states`` (see
    :func:`ledgerlens.plans.cases.case_states`); the others go to ``complaints_set_aside``."""
    version = new_version(table_root)
    write_parquet(states.filter(~F.col("accepted")).drop("accepted"), f"{version}/complaints_set_aside")
    write_parquet(canonical_complaints(states), f"{version}/complaints")
    publish(states.sparkSession, version)
    return states.sparkSession.read.parquet(f"{version}/complaints")
