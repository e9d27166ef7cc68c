"""Equi-join plus a bounded range condition, without per-key cross products.

Right rows are bucketed by position (width = window + 1); each left row is
sent to the (at most two) buckets its window overlaps. Joining on key and
bucket keeps a busy key from meeting all of its partner rows in one task, and
each matching pair is produced exactly once because a right row belongs to one
bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def band_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
              left_pos: str, right_pos: str, window: int) -> DataFrame:
    """Pairs with equal keys and left_pos <= right_pos <= left_pos + window."""
    width = window + 1
    lb = F.floor(F.col(left_pos) / width)
    l_b = left.withColumn("_bucket", F.explode(F.array(lb, lb + 1)))
    r_b = right.withColumn("_bucket", F.floor(F.col(right_pos) / width))
    cond = ((l_b[left_key] == r_b[right_key]) & (l_b["_bucket"] == r_b["_bucket"])
            & (r_b[right_pos] >= l_b[left_pos]) & (r_b[right_pos] <= l_b[left_pos] + window))
    return l_b.join(r_b, cond).drop(l_b["_bucket"]).drop(r_b["_bucket"])
