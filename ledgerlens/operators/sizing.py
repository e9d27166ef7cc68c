"""Size checks that guard broadcasts and single-task steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast or handled in one task.
SMALL_ROWS = 100_000


def at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has no more than ``limit`` rows (reads at most limit+1)."""
    return df.limit(limit + 1).count() <= limit


def broadcast_if_small(df: DataFrame, limit: int = SMALL_ROWS) -> DataFrame:
    """Hint a broadcast only after checking the row count; otherwise leave the
    join strategy to the planner and adaptive execution."""
    return F.broadcast(df) if at_most(df, limit) else df


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


# Target bytes per range partition of a sort the planner cannot resize. The estimate
# often is the size of compressed files; shuffled rows take about twice as much.
TARGET_PARTITION_BYTES = 16 * 1024 * 1024


def _known_bytes(plan, unknown: int) -> float:
    """Size of a plan from those of its tables whose size is known.

    Spark gives rows without statistics, such as created ones, a size that stands for
    "unknown", and multiplies the sizes of joined tables; here sizes are added up.
    """
    size = int(str(plan.stats().sizeInBytes()))
    inputs = [plan.children().apply(i) for i in range(plan.children().size())]
    if not inputs:
        return size if size < unknown else 0
    known = sum(_known_bytes(child, unknown) for child in inputs)
    if len(inputs) > 1:
        return known
    # What a projection or another step on a single input keeps of it.
    return known * size / max(1, int(str(inputs[0].stats().sizeInBytes())))


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` (no pass over the data), if known."""
    try:
        unknown = df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
        return int(_known_bytes(df._jdf.queryExecution().optimizedPlan(), unknown)) or None
    except Exception:  # estimates are optional; callers fall back to the setting
        return None


def partitions_for(df: DataFrame, target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """At least the configured shuffle partitions, more when the estimated size
    of ``df`` needs them to stay near ``target_bytes`` each."""
    base = shuffle_partitions(df)
    size = estimated_bytes(df)
    if not size or size <= 0:
        return base
    return max(base, min(1_000_000, -(-size // target_bytes)))
