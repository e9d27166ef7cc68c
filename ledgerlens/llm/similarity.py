"""Exact near-duplicate groups: a set-similarity join over word n-grams.

Each text is the set of its word n-grams; two texts link when the Jaccard
similarity of their sets reaches a threshold. The join never compares all pairs:

1. All n-grams are counted in a table of fixed size. N-grams well above the
   table's mean form the frequent classes and sort behind all others.
2. Two similar sets must share an n-gram near the start of that order (the
   prefix). Rare n-grams there are index keys on their own. If the prefix reaches
   into the frequent classes, it is extended and *pairs* of frequent n-grams are
   keys instead, so that one common passage does not bring texts together.
3. Texts with a common passage share many keys; of keys with the same rows one stays.
4. Rows that share a key are first compared with one central row of that key;
   then only rows that are still in different groups are compared with each other.
   Parity signatures give a lower bound of the difference of two sets, which
   drops nearly all false candidates; the rest is verified on the full sets.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.rows import numbered
from ledgerlens.llm.words import NOT_SPACE, mix, text_blocks, word_hashes
from ledgerlens.operators.graph import connected_components
from ledgerlens.operators.sizing import broadcast_if_small
from ledgerlens.session import work_path

# Slots of the count table: 2 ** TABLE_BITS. A frequent n-gram stands out when its
# count exceeds the noise of the others in its slot, which is about the square
# root of (all n-grams / slots); more slots suit a larger corpus.
TABLE_BITS = 22
_SLICES = 64
# 64-bit words of the two parity signatures: the short one is quickly compared, the
# long one, which also tells long texts apart, only where the short one does not suffice.
_SIGNATURES = {"signature": 4, "long_signature": 32}


def shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, index of its text) of each distinct n-gram of each text, by text.

    A text with fewer than ``n`` words, but not none, is one n-gram.
    """
    hashes, first = word_hashes(texts, NOT_SPACE)
    counts = np.diff(first)
    owner = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(hashes)) - np.repeat(first[:-1], counts)
    size = np.minimum(counts, n)[owner]
    start = np.flatnonzero(place + size <= counts[owner])
    size, owner = size[start], owner[start]
    grams = size.astype(np.uint64)
    for k in range(n):
        part = slice(None) if k == 0 else np.flatnonzero(size > k)
        grams[part] = mix(grams[part] * np.uint64(0x9E3779B97F4A7C15) + hashes[start[part] + k])
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[new], owner[new]


def identity(grams: np.ndarray) -> int | None:
    """A 64-bit value that stands for a set of n-grams; None for the empty set."""
    return int(mix(grams.sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0]) if len(grams) else None


def _add_slices(rows: DataFrame, keys: list[str]) -> DataFrame:
    def add(batches):
        sums: dict[tuple, np.ndarray] = {}
        for batch in batches:
            columns = [batch.column(k).to_pylist() for k in keys]
            for *key, counts in zip(*columns, batch.column("counts")):
                counts = np.frombuffer(zlib.decompress(counts.as_py()), np.int64)
                at = tuple(key)
                sums[at] = sums[at] + counts if at in sums else counts
        for at, counts in sums.items():
            yield pa.RecordBatch.from_pydict(
                {"slice": pa.array([at[0]], pa.int32()), "part": pa.array([at[-1]], pa.int32()),
                 "counts": pa.array([zlib.compress(counts.tobytes(), 1)], pa.binary())})
    return rows.repartition(*keys).mapInArrow(add, rows.schema)


def frequency_classes(documents: DataFrame, text: str, n: int, bits: int) -> np.ndarray:
    """Class of each slot of the count table: 0 for rare n-grams, else the number
    of binary digits of the count above the mean. All texts are counted."""
    def count(batches):
        table = np.zeros(1 << bits, np.int64)
        for batch in batches:
            for block in text_blocks(batch, text):
                grams, _ = shingles(block.column(text), n)
                np.add.at(table, (grams >> np.uint64(64 - bits)).astype(np.int64), 1)
        if table.any():
            part = TaskContext.get().partitionId() % 64
            yield pa.RecordBatch.from_pydict({
                "slice": pa.array(range(_SLICES), pa.int32()),
                "part": pa.array([part] * _SLICES, pa.int32()),
                "counts": pa.array([zlib.compress(x.tobytes(), 1)
                                    for x in np.split(table, _SLICES)], pa.binary())})

    counted = documents.select(text).mapInArrow(count, "slice int, part int, counts binary")
    table = np.zeros((_SLICES, (1 << bits) // _SLICES), np.int64)
    for row in _add_slices(_add_slices(counted, ["slice", "part"]), ["slice"]).toLocalIterator():
        table[row["slice"]] = np.frombuffer(zlib.decompress(row["counts"]), np.int64)
    table = table.reshape(-1)
    mean = table.mean()
    above = table - mean
    return np.where(above > 8 + 6 * np.sqrt(mean), np.log2(np.maximum(above, 1)) + 1, 0).astype(np.uint8)


def _index_keys(grams: np.ndarray, classes: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """Index keys of one set, and how many of them (the first ones) it needs as
    the smaller set of a pair.

    With s elements the overlap with a larger set is at least 2ps / (100 + p), with
    a smaller one ps / 100, for a similarity of p percent; a common element must
    lie within the elements that may be missing, and one more.
    """
    size = len(grams)
    order = np.lexsort((grams, classes))
    grams, frequent = grams[order], classes[order] > 0
    rare = size - int(frequent.sum())
    small = size + (-2 * percent * size) // (100 + percent) + 1
    large = size + (-percent * size) // 100 + 1
    keys, core = [mix(grams[:min(small, rare)])], min(small, rare)
    later = [grams[min(small, rare):min(large, rare)]]
    if large > rare:
        # As many hash classes as the larger set of a pair calls for. Sets that
        # share one more element than there are classes share two in one class.
        for groups in sorted({_groups(size), _groups(size * 100 // percent)}):
            tokens = grams[rare:large + groups]
            group = (mix(tokens) % np.uint64(groups)).astype(np.int64)
            by = np.argsort(group, kind="stable")
            group, tokens, place = group[by], tokens[by], by + rare
            for step in range(1, len(tokens)):
                pair = np.flatnonzero(group[step:] == group[:-step])
                if len(pair) == 0:
                    break
                a, b = tokens[pair], tokens[pair + step]
                both = mix(np.minimum(a, b) * np.uint64(3) + mix(np.maximum(a, b)) + np.uint64(groups))
                last = np.maximum(place[pair], place[pair + step])
                inner = (last < small + groups) & (small > rare)
                keys.append(both[inner])
                core += int(inner.sum())
                later.append(both[~inner])
    return np.concatenate(keys + later), core


def _groups(size: int) -> int:
    return 1 << max(0, size // 32).bit_length()


def _describe(documents: DataFrame, doc_id: str, text: str, n: int, percent: int,
              classes) -> DataFrame:
    """One row per document: its set's identity, size, signature and index keys."""
    def describe(batches):
        for batch in batches:
            for block in text_blocks(batch, text):
                grams, owner = shingles(block.column(text), n)
                first = np.searchsorted(owner, np.arange(block.num_rows + 1))
                level = classes.value[(grams >> np.uint64(64 - TABLE_BITS)).astype(np.int64)]
                nodes, rare, cores, keys = [], [], [], []
                signatures: dict[str, list] = {name: [] for name in _SIGNATURES}
                for start, end in zip(first[:-1], first[1:]):
                    part = grams[start:end]
                    if len(part) == 0:
                        nodes.append(identity(part)), rare.append(0), cores.append(0)
                        keys.append([])
                        for found in signatures.values():
                            found.append(None)
                        continue
                    nodes.append(identity(part))
                    rare.append(int((level[start:end] == 0).sum() * 1000 // len(part)))
                    for name, size in _SIGNATURES.items():
                        odd = np.bincount((part % np.uint64(64 * size)).astype(np.int64), minlength=64 * size) & 1
                        signatures[name].append(np.packbits(odd.astype(np.uint8)).view(np.int64))
                    own, core = _index_keys(part, level[start:end], percent)
                    keys.append(own.view(np.int64))
                    cores.append(core)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": block.column(doc_id).cast(pa.int64()),
                    "node": pa.array(nodes, pa.int64()),
                    "n_shingles": pa.array(np.diff(first), pa.int64()),
                    "rare": pa.array(rare, pa.int32()),
                    **{name: pa.array(found, pa.list_(pa.int64())) for name, found in signatures.items()},
                    "core": pa.array(cores, pa.int32()),
                    "keys": pa.array(keys, pa.list_(pa.int64()))})
    return documents.select(doc_id, text).mapInArrow(
        describe, "doc_id long, node long, n_shingles long, rare int, signature array<long>,"
                  " long_signature array<long>, core int, keys array<long>")


def _may_link(a: str, b: str, percent: int, signature: str = "signature"):
    """False only if sizes or signatures prove that two sets cannot link.

    A bit of a signature is the parity of the n-grams that hash to it, so two
    sets differ in at least as many n-grams as their signatures do in bits.
    """
    size_a, size_b = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    differ = sum((F.bit_count(F.col(f"{a}.{signature}")[i].bitwiseXOR(F.col(f"{b}.{signature}")[i]))
                  for i in range(_SIGNATURES[signature])), F.lit(0))
    return ((100 * F.least(size_a, size_b) >= percent * F.greatest(size_a, size_b))
            & ((100 + percent) * differ <= (100 - percent) * (size_a + size_b)))


def _long_may_link(a: str, b: str, percent: int):
    """As :func:`_may_link` by the long signature, in a form that keeps a join's code short."""
    differ = F.aggregate(F.zip_with(f"{a}.long_signature", f"{b}.long_signature",
                                    lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, k: n + k)
    return (100 + percent) * differ <= (100 - percent) * (F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles"))


class _Join:
    def __init__(self, documents, doc_id, text, n, percent):
        spark = documents.sparkSession
        self.documents, self.doc_id, self.text = documents, doc_id, text
        self.n, self.percent, self.folder = n, percent, work_path(spark, "similarity")
        self.spark, self.steps = spark, 0
        classes = spark.sparkContext.broadcast(frequency_classes(documents, text, n, TABLE_BITS))
        self.described = self.stored(_describe(documents, doc_id, text, n, percent, classes))
        self.sets = self.stored(self.described.filter("node is not null").groupBy("node").agg(
            F.min("doc_id").alias("doc_id"),
            *[F.first(c).alias(c) for c in ("n_shingles", "rare", *_SIGNATURES)]))

    def stored(self, rows: DataFrame) -> DataFrame:
        self.steps += 1
        path = f"{self.folder}/{self.steps}"
        rows.write.parquet(path)
        return self.spark.read.parquet(path)

    def candidates(self) -> DataFrame:
        """(key, node, core) of all rows whose key belongs to two sets or more.

        Of keys that bring the same rows together, only the smallest is kept.
        """
        rows = self.described.select("node", "core", F.posexplode("keys").alias("at", "key"))
        shared = self.stored(rows.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("b"))
                             .filter("a <> b").select("key"))
        rows = self.stored(rows.join(shared, "key").groupBy("key", "node")
                           .agg(F.max(F.col("at") < F.col("core")).alias("core")))
        members = rows.groupBy("key").agg(
            F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node", "core")).alias("x"),
            F.bit_xor(F.xxhash64("core", "node")).alias("y"))
        kept = self.stored(members.groupBy("n", "x", "y").agg(F.min("key").alias("key")).select("key"))
        return self.stored(rows.join(kept, "key"))

    def linked(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) of nodes whose full sets reach the threshold."""
        n, text, percent = self.n, self.text, self.percent
        sizes = self.sets.select("node", "n_shingles", "long_signature")
        pairs = self.stored(pairs.join(sizes.alias("s"), F.col("a") == F.col("s.node"))
                            .join(sizes.alias("t"), F.col("b") == F.col("t.node"))
                            .filter(_may_link("s", "t", percent, "long_signature")).select("a", "b"))
        needed = self.stored(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
                             .join(self.sets.select("node", "doc_id"), "node"))

        def full(batches):
            for batch in batches:
                for block in text_blocks(batch, text):
                    grams, owner = shingles(block.column(text), n)
                    first = np.searchsorted(owner, np.arange(block.num_rows + 1))
                    rows = pa.RecordBatch.from_pydict({
                        "node": block.column("node"),
                        "grams": pa.ListArray.from_arrays(pa.array(first, pa.int32()),
                                                          pa.array(grams.view(np.int64)))})
                    own = [identity(grams[a:b]) for a, b in zip(first[:-1], first[1:])]
                    # Where ids repeat, another text may carry the wanted id.
                    yield rows.filter(pc.equal(rows.column("node"), pa.array(own, pa.int64())))
        sets = self.stored(
            self.documents.join(broadcast_if_small(needed.withColumnRenamed("doc_id", "_needed")),
                                F.col(self.doc_id).eqNullSafe(F.col("_needed"))).select("node", text)
            .mapInArrow(full, "node long, grams array<long>"))
        both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("grams").alias("x")), "a")
                .join(sets.select(F.col("node").alias("b"), F.col("grams").alias("y")), "b"))
        common = F.size(F.array_intersect("x", "y"))
        return self.stored(both.filter(100 * common >= percent * (F.size("x") + F.size("y") - common))
                           .select("a", "b").distinct())

    def groups(self) -> DataFrame:
        """(node, component) of all sets with a link."""
        percent = self.percent
        sets = self.sets
        rows = self.candidates()
        # The centre of a key is its set with the smallest share of rare n-grams:
        # of edited copies, the one closest to what they have in common.
        centre = self.stored(
            rows.join(sets.select("node", "rare"), "node").groupBy("key")
            .agg(F.min(F.struct("rare", "node")).alias("centre"))
            .select("key", F.col("centre.node").alias("b")))
        star = (rows.join(centre, "key").filter("node <> b")
                .select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")).distinct())
        star = self.linked(star)
        first = self.stored(connected_components(star, "a", "b"))

        grouped = (rows.join(first, "node", "left")
                   .withColumn("component", F.coalesce("component", "node")))
        open_keys = self.stored(grouped.groupBy("key").agg(
            F.min("component").alias("x"), F.max("component").alias("y")).filter("x <> y").select("key"))
        rest = self.stored(grouped.join(open_keys, "key")
                           .join(sets.select("node", "n_shingles", *_SIGNATURES), "node"))
        s, t = rest.alias("s"), rest.alias("t")
        smaller = F.col("s.core") & (
            (F.col("s.n_shingles") < F.col("t.n_shingles"))
            | ((F.col("s.n_shingles") == F.col("t.n_shingles")) & F.col("t.core")
               & (F.col("s.node") < F.col("t.node"))))
        crossing = (s.join(t, (F.col("s.key") == F.col("t.key")) & smaller
                           & (F.col("s.component") != F.col("t.component"))
                           & _may_link("s", "t", percent) & _long_may_link("s", "t", percent))
                    .select(F.col("s.node").alias("a"), F.col("t.node").alias("b")).distinct())
        return connected_components(star.unionByName(self.linked(crossing)), "a", "b")


def similar_groups(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                   n: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document, one row per input row.

    Texts are compared by their distinct word ``n``-grams, A-Z in lower case and
    words split at white space; a text with fewer words is one n-gram. Two texts
    link when their Jaccard similarity is ``percent`` or more. ``component_id`` is
    the smallest ``doc_id`` that can be reached over links. A NULL text or one
    without words has no n-grams, links with nothing and is its own component. Rows with a
    NULL ``doc_id`` link like others and get the smallest known id of their
    component, if any. Other columns are ignored. Ids must be integers.
    """
    join = _Join(documents.select(doc_id, text), doc_id, text, n, percent)
    members = join.described.select("doc_id", "node", "n_shingles")
    # Stored first: adaptive execution splits a large group of equal texts over several
    # tasks only if the other side of the join is no aggregate.
    grouped = (members.join(join.stored(join.groups()), "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    grouped = join.stored(grouped.select("doc_id", "n_shingles", "component"))
    smallest = join.stored(grouped.filter("component is not null")
                           .groupBy("component").agg(F.min("doc_id").alias("component_id")))
    return grouped.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_per_group(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                       n: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group: that with the smallest id, NULL last.

    Of rows that repeat the smallest id, or that all have none, the first stored one
    stays. Texts without words all stay.
    """
    stored = numbered(documents, "_row")
    groups = similar_groups(stored, doc_id="_row", text=text, n=n, percent=percent)
    groups = groups.select(F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col(doc_id).isNull(), F.col(doc_id), F.col("_row").alias("_row")))
    kept = (stored.select("_row", F.col(doc_id)).join(groups, "_row")
            .groupBy("component_id").agg(first.alias("first")).select("first._row"))
    return stored.join(kept, "_row", "left_semi").select(*documents.columns)
