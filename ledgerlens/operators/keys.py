"""Dense surrogate keys: ids 1..n in a fixed order of natural-key columns.

A global ``row_number()`` window moves every row into one task, and
``monotonically_increasing_id`` is neither dense nor stable. Instead rows are
range-partitioned and sorted on the key and written once, each with its partition
and its position there (range boundaries are sampled, so they must not be
recomputed; ``monotonically_increasing_id`` encodes both numbers). A
per-partition row count turns positions into global ranks. The offset table has
one row per partition, so broadcasting it is bounded by the partition count.

Because the id is the row's rank in the key order, it does not depend on how the
input was partitioned: rebuilding from the same rows gives the same ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.sizing import at_most, partitions_for
from ledgerlens.session import work_path

_POS_BITS = 33  # monotonically_increasing_id = partition << 33 | position


def order_keys(cols) -> list[Column]:
    """Ascending, NULL first: the key order used by every surrogate id."""
    return [(F.col(c) if isinstance(c, str) else c).asc_nulls_first() for c in cols]


def dense_ids(df: DataFrame, order_cols: list[str], id_col: str, *, start: int = 1,
              tiebreak: bool = False, small_limit: int = 0,
              partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = ``start`` + rank of the row in ``order_cols`` order.

    ``tiebreak`` adds a per-row sequence so that many identical rows (copies of
    one record) can spread over several range partitions instead of one; copies
    are indistinguishable, so which copy takes which of their ids does not
    change the table. Use it only directly on a file scan, where that sequence
    is reproducible. Without ``partitions``, the range partition count follows
    the optimizer's size estimate of the input (see
    :func:`ledgerlens.operators.sizing.partitions_for`). ``small_limit`` > 0
    first checks whether the input has at most that many rows and then numbers
    it with one window, skipping the
    materialisation; the result is marked for broadcast, which is safe because
    its size was checked.
    """
    keys = order_keys(order_cols)
    if small_limit and at_most(df, small_limit):
        ranked = df.withColumn(id_col, (F.row_number().over(Window.orderBy(*keys))
                                        + (start - 1)).cast("long"))
        return F.broadcast(ranked)

    spark = df.sparkSession
    n_parts = partitions or partitions_for(df)
    if tiebreak:
        df = df.withColumn("_ll_tb", F.monotonically_increasing_id())
        keys = keys + [F.col("_ll_tb").asc()]
    path = work_path(spark, "numbered")
    (df.repartitionByRange(n_parts, *keys).sortWithinPartitions(*keys)
     .withColumn("_ll_at", F.monotonically_increasing_id()).drop("_ll_tb")
     .write.parquet(path))
    located = spark.read.parquet(path).withColumn("_ll_pid", F.shiftright("_ll_at", _POS_BITS))
    counts = located.groupBy("_ll_pid").agg(F.count(F.lit(1)).alias("_ll_n"))
    before = Window.orderBy("_ll_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_ll_pid", F.coalesce(F.sum("_ll_n").over(before), F.lit(0)).alias("_ll_off"))
    position = F.col("_ll_at") - F.shiftleft("_ll_pid", _POS_BITS)
    return (located.join(F.broadcast(offsets), "_ll_pid")
            .withColumn(id_col, (F.col("_ll_off") + position + start).cast("long"))
            .drop("_ll_pid", "_ll_at", "_ll_off"))


def gapless_range(df: DataFrame, key: str) -> tuple[int, int] | None:
    """First and last value of an integer key that has no NULL, repeat or gap; else None.

    Such a table holds exactly the keys between the two, so a foreign key is checked by
    comparing it with them instead of by a join. Each key sets one bit, and as many
    distinct bits as rows leave no room for repeats or gaps. Meant for tables stored in key
    order, as :func:`dense_ids` leaves them: each task then fills only a few bitmaps.
    """
    bits = F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(key)))
    buckets = df.groupBy(F.bitmap_bucket_number(key).alias("_bucket")).agg(
        F.count(F.lit(1)).alias("_rows"), bits.alias("_distinct"),
        F.min(key).alias("_first"), F.max(key).alias("_last"))
    rows, distinct, first, last = buckets.agg(
        F.sum("_rows"), F.sum(F.when(F.col("_bucket").isNotNull(), F.col("_distinct"))),
        F.min("_first"), F.max("_last")).first()
    return (first, last) if rows and rows == distinct == last - first + 1 else None
