"""Keyed lookups that stay balanced when a few keys carry much of the data.

A shuffle join sends every row of one key to one task, so a key holding a large
share of the rows (a merchant receiving a tenth of all payments) becomes one
oversized task. :func:`salted_lookup` counts the rows of each key, spreads the rows of
busy keys over several salts, and repeats the few dimension rows of those keys
once per salt, so that the lookup is still a single join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.sizing import shuffle_partitions
from ledgerlens.session import materialize


def busy_keys(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """(key, _salts) of every key with more than half an average partition's rows.

    There are at most ``2 * partitions`` of them, so the table can be broadcast.
    """
    total = df.count()
    share = max(1, total // (2 * partitions))
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.filter(F.col("_n") > share).select(key, F.ceil(F.col("_n") / share).alias("_salts"))


def salted_lookup(df: DataFrame, dim: DataFrame, key: str, spread_by: str,
                  counted: DataFrame | None = None, partitions: int | None = None) -> DataFrame:
    """Inner join of ``df`` with ``dim`` on ``key`` (``dim`` has one row per key).

    ``spread_by`` is a column of ``df`` whose values differ within a key, such as a
    row id. ``counted`` holds the same keys as ``df`` where counting them there is
    cheaper, because ``df`` is itself the result of a join.
    """
    busy = F.broadcast(materialize(busy_keys(df if counted is None else counted, key,
                                             partitions or shuffle_partitions(df))))
    salts = F.coalesce("_salts", F.lit(1)).cast("long")
    rows = (df.join(busy, key, "left").withColumn("_salt", F.pmod(F.xxhash64(spread_by), salts))
            .drop("_salts"))
    copies = (dim.join(busy, key, "left").withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), salts - 1)))
              .drop("_salts"))
    return rows.join(copies, [key, "_salt"]).drop("_salt")
