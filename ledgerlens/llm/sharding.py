"""Reproducible shuffling of a corpus into equal shards.

Rows are numbered by id, and the numbers are permuted by a Feistel network: a few
rounds, each of which changes one half of a number by a hash of the other half, so
that every number has exactly one image. Images beyond the last row are sent
through the network again until they fall inside (cycle walking). The shard and
slot of any row then follow from its number alone, without moving any text.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.keys import dense_ids

ROUNDS = 8


def permuted(number: Column, total: int, seed: int) -> Column:
    """The image of ``number`` (0 to ``total`` - 1) under a permutation of that range.

    A number splits into halves below ``a`` and ``b``, with ``a * b`` at most
    ``a`` above ``total``, so that few images need another walk.
    """
    a = max(1, math.isqrt(max(total - 1, 0)) + 1)
    b = max(1, -(-total // a))

    def walk(value: Column) -> Column:
        def turn(halves: Column, k: Column) -> Column:
            left, right = halves["left"], halves["right"]
            return F.struct(
                F.when(k % 2 == 0, F.pmod(left + F.pmod(F.xxhash64(right, k, F.lit(seed)), F.lit(a)), F.lit(a)))
                .otherwise(left).alias("left"),
                F.when(k % 2 == 1, F.pmod(right + F.pmod(F.xxhash64(left, k, F.lit(seed)), F.lit(b)), F.lit(b)))
                .otherwise(right).alias("right"))
        halves = F.struct((value % a).cast("long").alias("left"),
                          F.floor(value / a).cast("long").alias("right"))
        return F.aggregate(F.array(*[F.lit(k) for k in range(ROUNDS)]), halves, turn,
                           lambda h: h["right"] * a + h["left"])

    # At most a * b - total numbers lie outside, so a walk is no longer than that.
    # For large ranges 64 steps suffice: each leads outside with a chance of
    # one in the square root of the range.
    steps = max(1, min(a * b - total, 64))
    lost = F.raise_error(F.lit("a row number found no place in the permuted range")).cast("long")
    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), walk(number),
                       lambda at, _: F.when(at < total, at).otherwise(walk(at)),
                       lambda at: F.when(at < total, at).otherwise(lost))


def _place(number: Column, total: int, length: int, seed: int) -> Column:
    """``number`` permuted within its stretch of ``length`` numbers; the last stretch
    may be shorter."""
    full = total // length * length
    start = F.floor(number / length).cast("long") * length
    last = F.lit(full) + permuted(number - full, total - full, seed)
    if full == 0:
        return last
    place = start + permuted(number - start, length, seed)
    return place if full == total else F.when(number < full, place).otherwise(last)


def shard_documents(documents: DataFrame, *, shards: int = 16, seed: int = 0,
                    order: tuple[str, ...] = ("doc_id",), stretches: int = 1) -> DataFrame:
    """``documents`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0 in each).

    The numbers of rows per shard differ by one at most, and slots have no gaps.
    With ``stretches`` above 1, the rows in ``order`` are cut into about so many
    equal stretches and shuffled within each only, so that readers who go through
    the slots meet the stretches one after the other, as a curriculum needs it.
    The same rows in the same ``order`` get the same places, however they are
    partitioned; rows that tie in ``order`` may swap places, NULLs come
    first. Columns called ``shard`` or ``slot`` are replaced.
    """
    rows = documents.drop("shard", "slot")
    numbered = dense_ids(rows, list(order), "_number", start=0)
    total = numbered.count()
    length = max(1, -(-total // (shards * stretches))) * shards
    return (numbered.withColumn("_place", _place(F.col("_number"), total, length, seed))
            .withColumns({"shard": (F.col("_place") % shards).cast("int"),
                          "slot": F.floor(F.col("_place") / shards).cast("long")})
            .drop("_number", "_place"))
