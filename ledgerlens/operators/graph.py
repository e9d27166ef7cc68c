"""Graph algorithms over edge tables, iterated as DataFrame jobs.

Each iteration's result is checkpointed to the shared checkpoint folder, which
cuts the lineage (plans stay small) and lets a lost executor recompute only
the current iteration.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgerlens.session import ensure_checkpoint_dir, materialize

MAX_ROUNDS = 200


def _fingerprint_metrics() -> list:
    """Order-free summary of an edge set: size and two XOR-combined hashes."""
    return [F.count(F.lit(1)).alias("n"),
            F.bit_xor(F.xxhash64("src", "dst")).alias("h1"),
            F.bit_xor(F.hash("dst", "src").cast("long")).alias("h2")]


def _materialize_with_fingerprint(edges: DataFrame) -> tuple[DataFrame, tuple]:
    obs = Observation()
    out = materialize(edges.observe(obs, *_fingerprint_metrics()))
    got = obs.get
    return out, (got["n"], got["h1"], got["h2"])


def _with_minimum(edges: DataFrame, key: str, value: str) -> DataFrame:
    """``edges`` with ``_m``, the smallest ``value`` of each ``key``.

    The minima are stored before they are joined back: adaptive execution splits the
    rows of a hub over several tasks only if neither side of the join is an aggregate.
    """
    return edges.join(materialize(edges.groupBy(key).agg(F.min(value).alias("_m"))), key)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return (_with_minimum(both, "src", "dst")
            .filter(F.col("dst") > F.col("src"))
            .select(F.col("dst").alias("src"), F.least("src", "_m").alias("dst"))
            .distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
    return (_with_minimum(oriented, "u", "v")
            .select(F.explode(F.array("u", "v")).alias("src"), F.col("_m").alias("dst"))
            .filter(F.col("src") != F.col("dst"))
            .distinct())


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) where component is the smallest node of its component.

    Alternates the large-star and small-star edge rewrites (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014) until the edge set
    stops changing; the result is a star around each component's minimum. Every
    rewrite emits at most one edge per input edge, so no group is expanded into
    all its pairs. Self-loops mark nodes that belong to a graph on their own.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
    nodes = e.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    current, previous = _materialize_with_fingerprint(
        e.filter(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct())
    for _ in range(MAX_ROUNDS):
        # Each round reads its input several times, so the lineage is cut every
        # round; otherwise the plan would grow geometrically.
        current, fp = _materialize_with_fingerprint(_small_star(_large_star(current)))
        if fp == previous:
            break
        previous = fp
    else:
        raise RuntimeError("connected components did not converge")
    leaves = current.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return (nodes.join(leaves, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))


def pagerank(edges: DataFrame, nodes: DataFrame, *, damping: float = 0.85, weight: str | None = None,
             tol: float = 1e-10) -> DataFrame:
    """(node, rank): PageRank with uniform teleport and dangling mass spread evenly.

    rank(v) = (1 - d)/N + d * (sum over edges u->v of rank(u) * share(u, v)
    + sum over nodes u without out-edges of rank(u)/N), where a node's shares are equal
    or follow ``weight`` (above 0). Edges must be distinct.

    Teleport and dangling mass give every node the same amount, so ranks are
    proportional to y(v) = 1 + d * (sum of y(u) * share(u, v)), which needs neither. Only
    nodes with out-edges pass anything on. So the sum runs over these alone: each
    round passes on what the round before brought, and ends when nothing is left, after
    as many rounds as the longest path has nodes. Only cycles, where each turn keeps the
    share d, go on until less than ``tol`` of a node's rank is missing. A last pass
    over all edges gives the other nodes theirs, and all ranks are scaled to sum to 1.

    Every round's result is stored, so a lost executor costs one round, and both sides
    of its join are stored tables, so Spark can split a busy node over several tasks.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = edges.select("src", "dst", (F.col(weight) if weight else F.lit(1.0)).cast("double").alias("w"))
    out = materialize(links.groupBy("src").agg(F.sum("w").alias("_all")))
    links = materialize(links.join(out, "src").select("src", "dst", (F.col("w") / F.col("_all")).alias("share")))

    # What a node pays itself comes back at once: a geometric series.
    own = links.filter("src = dst").select("src", (1 / (1 - damping * F.col("share"))).alias("_own"))
    payers = materialize(out.select("src").join(own, "src", "left")
                         .select(F.col("src").alias("node"), F.coalesce("_own", F.lit(1.0)).alias("part")))
    inner = materialize(links.filter("src <> dst").join(payers.withColumnRenamed("node", "dst"), "dst")
                        .select("src", "dst", (damping * F.col("share") * F.col("part")).alias("pull")))
    brought, parts = payers, [payers]
    for _ in range(MAX_ROUNDS):
        watch = Observation()
        brought = materialize(
            inner.join(brought.withColumnRenamed("node", "src"), "src").groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("pull") * F.col("part")).alias("part"))
            .observe(watch, F.coalesce(F.sum("part"), F.lit(0.0)).alias("left")))
        parts.append(brought)
        if watch.get["left"] * damping / (1 - damping) < tol:
            break
        if len(parts) > 20:
            parts = [_summed(parts)]
    else:
        raise RuntimeError(f"PageRank did not converge within {MAX_ROUNDS} rounds")
    incoming = links.join(_summed(parts), F.col("src") == F.col("node")).groupBy("dst").agg(
        F.sum(F.col("share") * F.col("part")).alias("_in"))
    watch = Observation()
    ranks = materialize(nodes.join(incoming, F.col("node") == F.col("dst"), "left")
                        .select("node", (1 + damping * F.coalesce("_in", F.lit(0.0))).alias("rank"))
                        .observe(watch, F.sum("rank").alias("total")))
    return ranks.select("node", (F.col("rank") / F.lit(watch.get["total"])).alias("rank"))


def _summed(parts: list[DataFrame]) -> DataFrame:
    return materialize(reduce(DataFrame.unionByName, parts).groupBy("node").agg(F.sum("part").alias("part")))
