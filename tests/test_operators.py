"""Distributed operators against brute-force computations on small inputs."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import bandjoin, graph, keys, ranking, sizing
from ledgerlens.operators.correlation import relationship_summary
from ledgerlens.session import work_path


def _values(seed=3, n=3000):
    rng = random.Random(seed)
    vals = [rng.choice([0.0, 0.0, 1.0, -2.5, 1e6]) if rng.random() < 0.2
            else rng.lognormvariate(8, 2) * rng.choice([1, -1]) for _ in range(n)]
    return vals + [None, float("nan")]


def _np_percentile(vals, p):
    v = np.sort(np.array([x for x in vals if x is not None and not math.isnan(x)]))
    return float(np.percentile(v, p * 100, method="linear"))


def test_dense_ids_are_ranks_and_independent_of_partitioning(spark):
    rows = [(f"n{i % 37}", i % 5) for i in range(400)] + [(None, 1), (" n1", 2)]
    df = spark.createDataFrame(rows, "name string, k int").select("name").distinct()
    a = {r["name"]: r["id"] for r in keys.dense_ids(df.repartition(3), ["name"], "id").collect()}
    b = {r["name"]: r["id"] for r in keys.dense_ids(df.repartition(11), ["name"], "id",
                                                     partitions=5).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, len(a) + 1))
    order = sorted(a, key=lambda s: (s is not None, s or ""))
    assert [a[k] for k in order] == list(range(1, len(a) + 1))


def test_dense_ids_with_many_copies(spark):
    rows = [("same", 1)] * 300 + [(f"x{i}", i) for i in range(50)]
    df = spark.createDataFrame(rows, "s string, v int")
    out = keys.dense_ids(df, ["s", "v"], "id", tiebreak=True, partitions=6).toPandas()
    assert sorted(out["id"]) == list(range(1, 351))
    same = out[out["s"] == "same"]["id"]
    assert set(same) == set(range(1, 301))   # "same" sorts before every "x..."


def test_dense_ids_small_path(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,)], "t string")
    got = {r["t"]: r["id"] for r in keys.dense_ids(df, ["t"], "id", small_limit=10).collect()}
    assert got == {None: 1, "a": 2, "b": 3}


@pytest.mark.parametrize("ids,want", [
    (range(1, 70_001), (1, 70_000)),          # spans several bitmaps
    ([5, 3, 4], (3, 5)),
    ([-1, 0, 1], (-1, 1)),
    ([1, 2, 4], None),                        # a gap
    ([1, 2, 2, 4], None),                     # a repeat that makes up for a gap
    ([1, 2, None], None),
    ([], None)])
def test_gapless_range(spark, ids, want):
    df = spark.createDataFrame([(i,) for i in ids], "id long").repartition(3)
    assert keys.gapless_range(df, "id") == want


@pytest.mark.parametrize("limit", [100_000, 0])
def test_average_ranks(spark, limit):
    vals = [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5]
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    got = sorted((r["v"], r["r"]) for r in
                 ranking.average_ranks(df, "v", "r", small_limit=limit).collect())
    want = sorted(zip(map(float, vals), pd.Series(vals).rank(method="average")))
    assert got == want


def test_top_k_with_ties(spark):
    counts = [9, 8, 8, 7, 6, 5, 5, 4]
    df = spark.createDataFrame([(f"r{i}", c) for i, c in enumerate(counts)], "r string, c long")
    got = sorted((r["c"], r["rank"]) for r in ranking.top_k_with_ties(df, "c", 6, "rank").collect())
    assert got == sorted([(9, 1), (8, 2), (8, 2), (7, 4), (6, 5), (5, 6), (5, 6)])


def _pvalue(r, n):
    v = n - 2
    t = np.linspace(math.asin(abs(r)), math.pi / 2, 200001)
    f = np.cos(t) ** (v - 1)
    integral = np.trapezoid(f, t)
    return 2 * math.exp(math.lgamma((v + 1) / 2) - math.lgamma(v / 2)) / math.sqrt(math.pi) * integral


def test_relationship_summary_matches_numpy(spark):
    rng = np.random.default_rng(4)
    x = rng.integers(0, 10, 60).astype(float)   # ties on purpose
    y = 2.0 * x + rng.normal(0, 5, 60)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    row = relationship_summary(df, "x", "y", "case").first()
    r = np.corrcoef(x, y)[0, 1]
    rx, ry = pd.Series(x).rank().to_numpy(), pd.Series(y).rank().to_numpy()
    slope, intercept = np.polyfit(x, y, 1)
    assert row["pearson"] == pytest.approx(r, rel=1e-10)
    assert row["spearman"] == pytest.approx(np.corrcoef(rx, ry)[0, 1], rel=1e-10)
    assert row["ols_slope"] == pytest.approx(slope, rel=1e-9)
    assert row["ols_intercept"] == pytest.approx(intercept, rel=1e-9, abs=1e-9)
    assert row["ols_pvalue"] == pytest.approx(_pvalue(r, len(x)), rel=1e-4, abs=1e-12)


def test_relationship_summary_degenerate(spark):
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 5.0)], "x double, y double")
    row = relationship_summary(const, "x", "y", "c").first()
    assert row["pearson"] is None and row["ols_slope"] is None and row["ols_pvalue"] is None
    two = spark.createDataFrame([(1.0, 2.0), (2.0, 3.0)], "x double, y double")
    row = relationship_summary(two, "x", "y", "c").first()
    assert row["pearson"] == pytest.approx(1.0) and row["ols_pvalue"] is None


def test_band_join_matches_brute_force(spark):
    rng = random.Random(2)
    left = [(rng.choice("abc"), rng.randint(1, 100)) for _ in range(200)]
    right = [(rng.choice("abcd"), rng.randint(1, 130)) for _ in range(300)]
    ldf = spark.createDataFrame(left, "k string, p int")
    rdf = spark.createDataFrame(right, "k2 string, q int")
    got = sorted((r["k"], r["p"], r["q"]) for r in
                 bandjoin.band_join(ldf, rdf, "k", "k2", "p", "q", 24).collect())
    want = sorted((k, p, q) for k, p in left for k2, q in right if k == k2 and p <= q <= p + 24)
    assert got == want


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_connected_components_match_union_find(spark):
    rng = random.Random(9)
    names = [f"C{i:03d}" for i in range(120)]
    edges = [(rng.choice(names), rng.choice(names)) for _ in range(90)]
    edges += [(f"L{i:03d}", f"L{i + 1:03d}") for i in range(40)]   # a long chain
    edges += [("S1", "S1")]                                           # a self-loop only
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: r["component"] for r in graph.connected_components(df).collect()}
    comp = _union_find(edges)
    want = {}
    for node, root in comp.items():
        members = [m for m, rr in comp.items() if rr == root]
        want[node] = min(members)
    assert got == want


def test_components_split_the_rows_of_a_hub(spark):
    settings = {"spark.sql.adaptive.enabled": "true",
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        hub = spark.range(1, 20001, numPartitions=8).select(F.lit(0).cast("long").alias("src"), F.col("id").alias("dst"))
        others = spark.range(30000, 30400, 2).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
        edges = hub.unionByName(others)
        joined = graph._with_minimum(edges, "src", "dst")
        assert joined.filter("src = 0 and _m = 1").count() == 20000
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
        sizes = graph.connected_components(edges).groupBy("component").count()
        assert {r["component"]: r["count"] for r in sizes.collect()} == {
            0: 20001, **{k: 2 for k in range(30000, 30400, 2)}}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v) if v is not None else spark.conf.unset(k)


def _power_iteration(edges, nodes):
    idx, n = {x: i for i, x in enumerate(nodes)}, len(nodes)
    src, dst = (np.array([idx[e[k]] for e in edges]) for k in (0, 1))
    weight = np.array([e[2] for e in edges], float)
    out = np.bincount(src, weight, minlength=n)
    r = np.full(n, 1 / n)
    for _ in range(2000):
        r = 0.15 / n + 0.85 * (np.bincount(dst, r[src] * weight / out[src], minlength=n) + r[out == 0].sum() / n)
    return dict(zip(nodes, r))


@pytest.mark.parametrize("weight", [None, "w"])
def test_pagerank_matches_power_iteration(spark, weight):
    # A cycle of two, nodes that pay themselves (one of them nobody else), a chain,
    # and nodes that pay nobody or are linked with nobody.
    edges = [("a", "b", 3.0), ("b", "a", 1.0), ("a", "a", 2.0), ("b", "c", 5.0), ("s", "s", 1.0), ("c", "d", 1.0),
             ("d", "e", 1.0), ("c", "e", 9.0), ("x", "a", 0.5)]
    nodes = sorted({n for e in edges for n in e[:2]} | {"alone"})
    rows = spark.createDataFrame(edges, "src string, dst string, w double")
    got = {r["node"]: r["rank"] for r in graph.pagerank(
        rows, spark.createDataFrame([(x,) for x in nodes], "node string"), weight=weight).collect()}
    want = _power_iteration([(*e[:2], e[2] if weight else 1) for e in edges], nodes)
    assert got == pytest.approx(want, rel=1e-9) and sum(got.values()) == pytest.approx(1)


def test_pagerank_without_cycles_takes_few_rounds(spark, monkeypatch):
    monkeypatch.setattr(graph, "MAX_ROUNDS", 4)
    edges = spark.createDataFrame([(k, k + 1) for k in range(0, 40) if k % 4 < 3], "src long, dst long")
    ranks = graph.pagerank(edges, spark.range(40).toDF("node"))
    assert ranks.count() == 40
    assert graph.pagerank(edges.limit(0), spark.range(0).toDF("node")).count() == 0


def test_salted_lookup_matches_plain_join(spark):
    from ledgerlens.operators.joins import busy_keys, salted_lookup
    rows = [("M1", i) for i in range(500)] + [(f"C{i}", i) for i in range(300)] + [("C5", 1)]
    df = spark.createDataFrame(rows, "k string, v int")
    dim = spark.createDataFrame([("M1", 1)] + [(f"C{i}", i + 2) for i in range(300)],
                                "k string, id int")
    assert [tuple(r) for r in busy_keys(df, "k", partitions=4).collect()] == [("M1", 5)]
    got = sorted(map(tuple, salted_lookup(df, dim, "k", "v", partitions=4)
                     .select("k", "v", "id").collect()))
    want = sorted(map(tuple, df.join(dim, "k").select("k", "v", "id").collect()))
    assert got == want


def test_chain_labels_are_unknown_if_either_is(spark):
    from ledgerlens import schemas
    from ledgerlens.plans import accounts, warehouse
    labels = [(None, 0), (None, 1), (None, None), (1, 0), (1, 1)]
    rows = []
    for k, (first, second) in enumerate(labels):
        rows += [(1, "TRANSFER", 5.0 + k, f"C{k}", 5.0, 0.0, f"C1{k}", 0.0, 0.0, first, 0),
                 (2, "CASH_OUT", 5.0 + k, f"C1{k}", 5.0, 0.0, "C9", 0.0, 0.0, second, 0)]
    tx = warehouse.processed_transactions(spark.createDataFrame(rows, schemas.RAW_TRANSACTIONS))
    got = {r["mule"]: r["both_fraud"] for r in accounts.transfer_cashout_chains(tx).collect()}
    assert got == {"C10": None, "C11": None, "C12": None, "C13": False, "C14": True}


def test_size_estimates_add_up_known_tables_only(spark):
    path = work_path(spark, "test-sizes")
    spark.range(200_000).withColumn("v", F.rand(1)).write.parquet(path)
    stored = spark.read.parquet(path)
    created = spark.createDataFrame([(1, 0.5)], "id long, v double")
    alone = sizing.estimated_bytes(stored)
    assert sizing.estimated_bytes(created) is None
    assert sizing.estimated_bytes(stored.unionByName(created)) == alone
    assert sizing.estimated_bytes(stored.join(stored.withColumnRenamed("v", "w"), "id")) <= 4 * alone
    assert sizing.partitions_for(stored.unionByName(created), alone // 20) in (20, 21)


def test_numbering_a_larger_table_takes_more_tasks(spark):
    path = work_path(spark, "test-larger")
    spark.range(4_000_000).withColumn("v", F.rand(1)).write.parquet(path)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        numbered = keys.dense_ids(spark.read.parquet(path), ["v"], "n")
        assert len(numbered.inputFiles()) >= 3
        assert numbered.agg(F.min("n"), F.max("n"), F.count_distinct("n")).first() == (1, 4_000_000, 4_000_000)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
