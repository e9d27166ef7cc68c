"""Row numbers for tables whose ids may repeat or be missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import work_path


def numbered(rows: DataFrame, name: str) -> DataFrame:
    """A stored copy of ``rows`` with a unique number ``name`` for each row.

    Stored, since the numbers could change each time they are computed.
    """
    folder = work_path(rows.sparkSession, "numbered")
    rows.withColumn(name, F.monotonically_increasing_id()).write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)
