"""Access to the landed input tables of one data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``:
``mobile_txns`` (transaction log with the export's camel-case headers),
``complaint_rows`` (complaint export, every column text) and the three macro
series ``unrate_obs``, ``cpi_obs`` and ``fx_obs`` (text columns).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one landed table, with its declared schema when one is known."""
    schema = schemas.LANDED.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mobile_txns")


def complaint_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "complaint_rows")


def series_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three landed macro series keyed by their source series name."""
    return {series: read_table(spark, data_dir, table)
            for series, table in schemas.SERIES_TABLES.items()}
