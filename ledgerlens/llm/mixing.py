"""Mixing the sources of a corpus along a training curriculum.

Each source has a schedule: its weight at points of the training run, from 0 to 1,
linear in between. The integral of the schedule is the source's share of all
words. Within a source, documents stand in a fixed shuffled order, repeated as
often as the share asks for; the running count of words there is inverted through
the integrated schedule, which gives each document the moment at which the run
has asked for just so many words of its source. Sorting by that moment yields the
training order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.rows import numbered
from ledgerlens.operators.sizing import partitions_for
from ledgerlens.session import work_path

Knots = list[tuple[float, float]]

# Schedules given in turn to the sources in code point order, as (moment, weight):
# one source starts strong and fades, one stays even, one grows.
SCHEDULES: list[Knots] = [
    [(0.0, 4.5), (1.0, 1.5)],
    [(0.0, 1.0), (1.0, 1.0)],
    [(0.0, 1.0), (0.5, 2.0), (1.0, 3.0)],
]


def by_turn(sources: list[str | None]) -> dict[str | None, Knots]:
    """:data:`SCHEDULES` in turn, for sources by code point, NULL last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {source: SCHEDULES[i % len(SCHEDULES)] for i, source in enumerate(ordered)}


def word_count(text: str) -> Column:
    """Runs of characters other than white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _segments(knots: Knots) -> list[tuple[float, float, float, float, float]]:
    """(start, length, weight there, slope, integral before) of each line."""
    found, area = [], 0.0
    for (t, w), (u, v) in zip(knots, knots[1:]):
        if u > t:
            found.append((t, u - t, w, (v - w) / (u - t), area))
            area += (w + v) / 2 * (u - t)
    return found


def integral(knots: Knots) -> float:
    t, length, weight, slope, before = _segments(knots)[-1]
    return before + weight * length + slope * length * length / 2


def share_out(sizes: dict, weights: dict, total: float, most: float) -> dict:
    """``total`` words shared by weight, no source getting over ``most`` times its
    size; what a source cannot take goes to the others by weight, again and again."""
    targets, left, free = {}, float(total), {s for s in sizes if weights[s] > 0}
    while free:
        unit = left / sum(weights[s] for s in free)
        full = {s for s in free if unit * weights[s] > most * sizes[s]}
        if not full:
            return {s: unit * weights[s] if s in free else targets.get(s, 0.0) for s in sizes}
        targets |= {s: most * float(sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        free -= full
    return {s: targets.get(s, 0.0) for s in sizes}


def _moment(knots: Knots, share: Column) -> Column:
    """When the schedule's integral reaches ``share`` (0 to 1) of its total."""
    area, found = share * integral(knots), F.lit(0.0)
    for t, length, weight, slope, before in _segments(knots):
        rest = F.greatest(area - before, F.lit(0.0))
        root = weight + F.sqrt(F.greatest(F.lit(weight * weight) + 2 * slope * rest, F.lit(0.0)))
        step = F.when(root > 0, 2 * rest / root).otherwise(0.0)
        found = F.when(area >= before, t + F.least(step, F.lit(length))).otherwise(found)
    return found


def curriculum(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
               source: str = "source", schedules: Callable[[list], dict] = by_turn,
               amount: float = 1.5, most: float = 2.0, seed: int = 0, row: str | None = None) -> DataFrame:
    """(doc_id, source, size, source_size, target, moments) of every document.

    ``schedules`` gives each source its schedule. The mix holds ``amount`` times the
    words of all documents; no source is repeated more than ``most`` times.
    ``moments`` lists when in the run the document is read: it is empty if
    the mix leaves the document out. Each source's words differ from its ``target``
    by less than one document. The result does not depend on partitioning. NULL
    and empty texts have size 0 and are read as often as their neighbours. Repeated
    rows count each; NULL sources form one source; other columns are ignored. If
    ``row`` names a column that numbers the rows, the result has it too, as ``row``.

    One row per source goes to the driver; documents never do.
    """
    spark = documents.sparkSession
    folder = work_path(spark, "curriculum")
    order = ["source", "turn", "doc_id", "size", *(["content", "row"] if row else [])]
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                            word_count(text).alias("size"), F.xxhash64(F.lit(seed), doc_id).alias("turn"),
                            *([F.xxhash64(text).alias("content"), F.col(row).alias("row")] if row else []))
    (rows.repartitionByRange(partitions_for(rows), *order).sortWithinPartitions(*order)
     .withColumn("part", F.spark_partition_id()).write.parquet(folder))
    rows = spark.read.parquet(folder)

    # Running sums: inside each stored part, plus all earlier parts of the source.
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("words"))
    parts = parts.select(F.col("source").alias("s"), F.col("part").alias("p"), "words",
                         F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    sizes = {r["s"]: r["words"] for r in parts.groupBy("s").agg(F.sum("words").alias("words")).collect()}
    knots = schedules(list(sizes))
    targets = share_out(sizes, {s: integral(knots[s]) for s in sizes}, amount * sum(sizes.values()), most)
    kinds = [list(k) for k in dict.fromkeys(tuple(knots[s]) for s in sizes)]
    table = spark.createDataFrame(
        [(s, sizes[s], targets[s], kinds.index(list(knots[s]))) for s in sizes],
        "s string, source_size long, target double, kind int")

    inside = Window.partitionBy("part", "source").orderBy(*order[1:]).rowsBetween(
        Window.unboundedPreceding, -1)
    rows = (rows.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(F.broadcast(parts), (F.col("part") == F.col("p")) & F.col("source").eqNullSafe(F.col("s")))
            .drop("s").join(F.broadcast(table), F.col("source").eqNullSafe(F.col("s"))))
    # A document is read in each pass over its source whose target lies beyond
    # the document's middle.
    middle = F.col("before") + F.col("inside") + F.col("size") / 2
    passes = range(max(1, -int(-most // 1)))
    reads = F.filter(F.array(*[middle + F.lit(p) * F.col("source_size") for p in passes]),
                     lambda at: at < F.col("target"))

    def moment(at: Column) -> Column:
        found = F.lit(0.0)
        for kind, line in enumerate(kinds):
            found = F.when(F.col("kind") == kind, _moment(line, at / F.col("target"))).otherwise(found)
        return found

    return rows.select("doc_id", "source", "size", "source_size", "target",
                       F.transform(reads, moment).alias("moments"), *(["row"] if row else []))


def mixed_documents(documents: DataFrame, *, doc_id: str = "doc_id", **options) -> DataFrame:
    """The rows of ``documents`` in training order, each as often as it is read.

    Options are those of :func:`curriculum`. Rows that repeat an id or have none are
    read at their own moments. The rows are range-partitioned and sorted by moment.
    """
    stored = numbered(documents, "_row")
    plan = curriculum(stored, doc_id=doc_id, row="_row", **options)
    plan = plan.select(F.col("row").alias("_row"), F.col("moments").alias("_moments"))
    read = stored.join(plan, "_row").withColumn("_moment", F.explode("_moments"))
    return (read.repartitionByRange(partitions_for(documents), "_moment", doc_id)
            .sortWithinPartitions("_moment", doc_id).select(*documents.columns))
