"""File access: landed CSV and Parquet, dataset writes and versioned publication.

Publication model: a dataset group (the warehouse, the typed complaints) is
written into a new version folder ``<root>/v=<stamp>``; only after every table is
written and validated does a ``_PUBLISHED`` marker appear in it. Readers take
the newest marked version, so a failed or half-written run never replaces the
previous data and a group of tables changes all at once.

A version can hold a record, which names the folders that make up each table. A load
that only adds rows writes these alone and lists the folders of earlier versions too.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


PUBLISHED_MARKER = "_PUBLISHED"
RECORD = "_TABLES.json"


def read_typed_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Header CSV with an explicit schema, or inferred types when none is given
    (inference costs an extra pass over the file)."""
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def read_string_csv(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV with every column as text; quoted fields may span lines.

    Such a file cannot be split, so one task reads each file: large exports should
    arrive as many files.
    """
    return (spark.read.option("header", True).option("multiLine", True)
            .option("quote", '"').option("escape", '"').option("inferSchema", False)
            .csv(path))


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_parquet(df: DataFrame, path: str, partition_by=None) -> None:
    """Replace the dataset at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


# ------------------------------------------------------------------ filesystem
def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


def new_version(root: str) -> str:
    """A version folder name that sorts after every earlier one."""
    return f"{root.rstrip('/')}/v={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, version_dir: str) -> None:
    touch(spark, f"{version_dir}/{PUBLISHED_MARKER}")


def current_version(spark: SparkSession, root: str) -> str | None:
    """Newest published version folder under ``root``, or None."""
    root = root.rstrip("/")
    for name in reversed(list_dirs(spark, root)):
        if name.startswith("v=") and exists(spark, f"{root}/{name}/{PUBLISHED_MARKER}"):
            return f"{root}/{name}"
    return None


def write_record(spark: SparkSession, version: str, record: dict) -> None:
    """Store what a version holds: ``tables`` (folders of each table, relative to the
    root of all versions), ``rows`` of each, and anything else its writer notes."""
    fs, p = _fs(spark, f"{version}/{RECORD}")
    out = fs.create(p, True)
    out.write(bytearray(json.dumps(record, indent=1).encode()))
    out.close()


def read_record(spark: SparkSession, version: str) -> dict | None:
    fs, p = _fs(spark, f"{version}/{RECORD}")
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def table_folders(spark: SparkSession, version: str, table: str) -> list[str]:
    """All folders of a table as a version sees it."""
    record = read_record(spark, version)
    if record is None:
        return [f"{version}/{table}"]
    root = version.rsplit("/", 1)[0]
    return [f"{root}/{folder}" for folder in record["tables"][table]]


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return spark.read.parquet(*table_folders(spark, version, table))
