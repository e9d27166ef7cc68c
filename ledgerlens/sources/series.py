"""Macro series storage: the landed series kept as text, partitioned by series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import quoted
from ledgerlens.sources.files import write_parquet


def stack_series(landed: dict[str, DataFrame]) -> DataFrame:
    """(series, date, value) text rows: each table's first column is its date,
    its second its value, both kept exactly as landed."""
    parts = []
    for name, df in landed.items():
        date_col, value_col = df.columns[0], df.columns[1]
        parts.append(df.select(F.lit(name).alias("series"),
                               F.col(quoted(date_col)).cast("string").alias("date"),
                               F.col(quoted(value_col)).cast("string").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_series(landed: dict[str, DataFrame], dst: str) -> DataFrame:
    """Store the series partitioned by name; return (series, n_rows) as written.

    Row counts are observed while the rows are written, so no second pass over
    the stored data is needed.
    """
    from pyspark.sql import Observation
    obs = Observation("ingest_series")
    names = list(landed)
    stacked = stack_series(landed).observe(
        obs, *[F.count_if(F.col("series") == name).alias(f"n{i}") for i, name in enumerate(names)])
    write_parquet(stacked, dst, partition_by=["series"])
    counts = obs.get
    spark = landed[names[0]].sparkSession
    return spark.createDataFrame([(name, int(counts[f"n{i}"])) for i, name in enumerate(names)],
                                 "series string, n_rows bigint")


INGEST_MACRO_SERIES_SQL = """SELECT 'UNRATE' AS series, count(*) AS n_rows FROM unrate_obs
UNION ALL SELECT 'CPIAUCSL', count(*) FROM cpi_obs
UNION ALL SELECT 'DEXUSEU', count(*) FROM fx_obs"""
