"""Sums and maxima over everything that sorts before a row, without a global window.

A window over all rows in value order runs in one task. Here rows are range-partitioned
and stored once; each partition computes its own running values, and what the partitions
before it hold is carried over. Ranges are contiguous, so a group that spans ``p``
partitions needs ``p - 1`` carried rows: never more of them than partitions.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.sizing import partitions_for
from ledgerlens.session import materialize

_COMBINE = {
    "sum": (F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))),
    "max": (F.max, lambda a, b: F.greatest(a, b)),  # skips NULL
}


def stored_in_order(df: DataFrame, order: list, partitions: int | None = None) -> DataFrame:
    """``df`` range-partitioned on ``order`` and stored, with its partition in ``_part``.

    Stored because range bounds are sampled and must not be drawn again.
    """
    n = partitions or partitions_for(df)
    return materialize(df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()))


def with_earlier(df: DataFrame, groups: list[str], order: str, earlier: dict[str, tuple[str, str]],
                 partitions: int | None = None) -> DataFrame:
    """Add columns that aggregate the rows of the same group that sort before a row.

    ``earlier`` maps a new column to (``"sum"`` or ``"max"``, source column). A sum
    without earlier rows is 0, a maximum NULL. Rows equal in groups and ``order`` have no
    defined order among themselves, so aggregate such rows first where that matters.
    Groups may be NULL, which is a group like any other.
    """
    stored = stored_in_order(df, [*groups, order], partitions)
    by_part = Window.partitionBy(*groups).orderBy("_part")
    before_part = by_part.rowsBetween(Window.unboundedPreceding, -1)
    totals = stored.groupBy(*groups, "_part").agg(
        *[_COMBINE[kind][0](source).alias(name) for name, (kind, source) in earlier.items()])
    carried = totals.select(
        *[F.col(g).alias(f"_c_{g}") for g in groups], F.col("_part").alias("_c_part"),
        F.lag("_part").over(by_part).isNotNull().alias("_spans"),
        *[_COMBINE[kind][0](name).over(before_part).alias(f"_c_{name}")
          for name, (kind, _) in earlier.items()]).filter("_spans").drop("_spans")
    inside = Window.partitionBy("_part", *groups).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    running = stored.select("*", *[_COMBINE[kind][0](source).over(inside).alias(name)
                                   for name, (kind, source) in earlier.items()])
    same = reduce(and_, [F.col(g).eqNullSafe(F.col(f"_c_{g}")) for g in groups],
                  F.col("_part") == F.col("_c_part"))
    return running.join(F.broadcast(carried), same, "left").select(*df.columns, *[
        _COMBINE[kind][1](F.col(name), F.col(f"_c_{name}")).alias(name)
        for name, (kind, _) in earlier.items()])
