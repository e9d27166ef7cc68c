"""Ranks with ties, top-k with ties and average ranks, without global windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.ordered import stored_in_order
from ledgerlens.operators.sizing import SMALL_ROWS, at_most
from ledgerlens.session import materialize


def rank_within(df: DataFrame, partition_cols, score_col: str, rank_col: str) -> DataFrame:
    """``rank_col`` = 1 + number of rows of the same partition with a larger score.

    Meant for already aggregated inputs (one row per item of a partition), so a
    window partition holds the items of one group, not raw rows.
    """
    w = Window.partitionBy(*partition_cols).orderBy(F.desc(score_col))
    return df.withColumn(rank_col, F.rank().over(w).cast("int"))


def top_k_with_ties(df: DataFrame, score_col: str, k: int, rank_col: str) -> DataFrame:
    """Rows whose score ranks within the top ``k``, ties at the cut kept.

    The k-th largest score comes from a distributed top-k (each task keeps k
    scores). Ranks are computed on the table of distinct kept scores, which has
    at most k rows, so the single-partition window is bounded by k.
    """
    cut = df.select(score_col).orderBy(F.desc(score_col)).limit(k).agg(
        F.min(score_col).alias("_cut"))
    kept = df.filter(F.col(score_col) >= cut.scalar())
    per_score = kept.groupBy(score_col).agg(F.count(F.lit(1)).alias("_ties"))
    above = Window.orderBy(F.desc(score_col)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_score.select(score_col, (F.coalesce(F.sum("_ties").over(above), F.lit(0)) + 1)
                             .cast("int").alias(rank_col))
    return kept.join(F.broadcast(ranks), score_col)


def average_ranks(df: DataFrame, value_col: str, rank_col: str, small_limit: int = SMALL_ROWS,
                  partitions: int | None = None) -> DataFrame:
    """Attach the 1-based average rank of ``value_col`` (ties share the mean rank).

    A NULL value has no rank and does not count. Inputs checked to hold at most
    ``small_limit`` rows are ranked with one window. Larger inputs are stored in value
    order, where a much repeated value spreads over several partitions, and ranked
    within each partition. Only values that cross a partition's edge need more: their
    first and last positions come from the counts at the edges, at most one such value
    per partition. No row is joined on its value with a table of all values.
    """
    value = F.col(value_col)
    if small_limit and at_most(df, small_limit):
        ties = F.count(F.lit(1)).over(Window.partitionBy(value_col))
        rank = F.rank().over(Window.orderBy(value.asc_nulls_last())) + (ties - 1) / 2.0
        return df.withColumn(rank_col, F.when(value.isNotNull(), rank))

    stored = stored_in_order(df.withColumn("_tie", F.monotonically_increasing_id()),
                             [value.asc_nulls_last(), F.col("_tie")], partitions)
    known = stored.filter(value.isNotNull())
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = known.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min(value).alias("_lo"),
                                       F.max(value).alias("_hi"))
    parts = materialize(parts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))))
    crossing = (parts.select(F.explode(F.array_distinct(F.array("_lo", "_hi"))).alias("_edge"))
                .groupBy("_edge").agg(F.count(F.lit(1)).alias("_parts")).filter("_parts > 1"))
    # In the first partition that holds it, such a value comes last.
    held = (known.join(F.broadcast(crossing), value == F.col("_edge")).groupBy("_edge", "_part")
            .agg(F.count(F.lit(1)).alias("_held")).join(F.broadcast(parts), "_part"))
    edges = held.groupBy("_edge").agg(
        (F.min(F.col("_before") + F.col("_n") - F.col("_held")) + (F.sum("_held") + 1) / 2.0)
        .alias("_edge_rank"))
    ties = F.count(F.lit(1)).over(Window.partitionBy("_part", value_col))
    inside = F.rank().over(Window.partitionBy("_part").orderBy(value.asc_nulls_last()))
    return (stored.withColumn("_inside", inside + (ties - 1) / 2.0)
            .join(F.broadcast(parts.select("_part", "_before")), "_part", "left")
            .join(F.broadcast(edges), value == F.col("_edge"), "left")
            .select(*df.columns, F.when(value.isNotNull(), F.coalesce(
                "_edge_rank", F.col("_before") + F.col("_inside"))).alias(rank_col)))
