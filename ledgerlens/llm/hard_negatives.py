"""Hard negatives for contrastive training: rows of another label that an anchor finds
nearly as similar as its own positives.

All vectors are sorted along a Hilbert curve, so that neighbours in space stand close
together, and stored in blocks. Each block knows the smallest and largest value of each
dimension (its zone map). From these intervals follow bounds of every inner product
with the block's rows, which tell the blocks that an anchor's window of scores must read
from those that it can skip. Anchors are searched in chunks, so that one reading of a
block serves many of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.vectors import matrix, scaled, usable
from ledgerlens.operators.keys import dense_ids
from ledgerlens.operators.sizing import shuffle_partitions
from ledgerlens.session import work_path

BLOCK_ROWS = 1024      # rows of a candidate block
CHUNK_ANCHORS = 16384  # anchors that share the reading of blocks
TASK_BLOCKS = 500      # blocks that one task reads at most
CURVE_BITS = 4         # cells per dimension of the curve, as a power of 2
_SLICE = 2048          # anchors compared with a block at once

_ITEM = ("chunk int, part int, block long, rows array<long>, ids array<long>, labels array<long>, "
         "vectors binary, low array<double>, high array<double>")


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of ``cells`` (numbers below 2 ** ``bits``) on a Hilbert curve, as
    bytes that sort in that order. The curve turns at each level as in J. Skilling,
    "Programming the Hilbert curve" (2004), here for all rows at once."""
    axes = np.ascontiguousarray(cells.T, np.int64)
    turns = range(bits - 1, 0, -1) if len(axes) > 1 else ()  # a line has none
    for level in turns:
        below = (1 << level) - 1
        for axis in axes:
            upper = (axis >> level) & 1 == 1
            swapped = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(upper, below, swapped)
            axis ^= swapped
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turned = np.zeros(axes.shape[1], np.int64)
    for level in turns:
        turned ^= np.where((axes[-1] >> level) & 1, (1 << level) - 1, 0)
    axes ^= turned
    planes = [(axes >> level) & 1 for level in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).T.astype(np.uint8), axis=1)


class _Windows:
    """Anchors of a chunk, their windows of scores and the best rows found in each."""

    def __init__(self, rows: list, width: int, same_label: bool, most: int):
        self.same, self.most = same_label, most
        self.rows = np.array([r["rows"][0] for r in rows])
        self.labels = np.array([r["labels"][0] for r in rows])
        self.x = np.frombuffer(b"".join(r["vectors"] for r in rows), "<i4").reshape(-1, width).astype(float)
        self.plus, self.minus = np.maximum(self.x, 0), np.minimum(self.x, 0)
        number = max(len(r["low"]) for r in rows)
        fill = lambda name, other: np.array([r[name] + [other] * (number - len(r[name])) for r in rows])
        self.low, self.high = fill("low", np.inf), fill("high", -np.inf)
        self.scores = np.full((len(rows), number, most), -np.inf)
        self.ids = np.zeros(self.scores.shape, np.int64)

    def search(self, block: dict) -> None:
        low, high = np.array(block["low"]), np.array(block["high"])
        upper = self.plus @ high + self.minus @ low
        lower = self.plus @ low + self.minus @ high
        wanted = np.maximum(self.low, self.scores[:, :, -1])
        readers = np.flatnonzero(((upper[:, None] >= wanted) & (lower[:, None] <= self.high)).any(1))
        if len(readers) == 0:
            return
        rows, ids, labels = (np.array(block[c]) for c in ("rows", "ids", "labels"))
        x = np.frombuffer(block["vectors"], "<i4").reshape(len(rows), -1).astype(float)
        for start in range(0, len(readers), _SLICE):
            self._compare(readers[start:start + _SLICE], rows, ids, labels, x)

    def _compare(self, at, rows, ids, labels, x) -> None:
        scores = self.x[at] @ x.T
        allowed = (self.labels[at, None] == labels) == self.same
        allowed &= self.rows[at, None] != rows
        scores = np.where(allowed, scores, np.nan)
        for window in range(self.low.shape[1]):
            low = np.maximum(self.low[at, window], self.scores[at, window, -1])
            inside = (scores >= low[:, None]) & (scores <= self.high[at, window, None])
            own = np.flatnonzero(inside.any(1))
            if len(own) == 0:
                continue
            # Rows stand by id, so that of equal scores the earlier one ranks higher.
            ranked = np.where(inside[own], scores[own] * len(rows) - np.arange(len(rows)), -np.inf)
            most = min(self.most, len(rows))
            best = np.argpartition(ranked, len(rows) - most, axis=1)[:, -most:]
            found = np.where(np.isfinite(np.take_along_axis(ranked, best, 1)),
                             np.take_along_axis(scores[own], best, 1), -np.inf)
            found = np.concatenate([self.scores[at[own], window], found], axis=1)
            names = np.concatenate([self.ids[at[own], window], ids[best]], axis=1)
            order = np.lexsort((names, -found), axis=1)[:, :self.most]
            self.scores[at[own], window] = np.take_along_axis(found, order, 1)
            self.ids[at[own], window] = np.take_along_axis(names, order, 1)

    def found(self) -> pa.RecordBatch:
        anchor, window, place = np.nonzero(np.isfinite(self.scores))
        return pa.RecordBatch.from_pydict({
            "row": pa.array(self.rows[anchor], pa.int64()), "window": pa.array(window, pa.int32()),
            "score": pa.array(self.scores[anchor, window, place].astype(np.int64)),
            "vec_id": pa.array(self.ids[anchor, window, place], pa.int64())})


def _bound(pick, a: str, b: str) -> Column:
    """Smallest or largest possible inner product of two zones, by interval arithmetic."""
    ends = F.arrays_zip(f"{a}_low", f"{a}_high", f"{b}_low", f"{b}_high")
    return F.aggregate(ends, F.lit(0.0), lambda total, z: total + pick(*[
        z[f"{a}_{one}"] * z[f"{b}_{other}"] for one in ("low", "high") for other in ("low", "high")]))


def _zone(table: pa.Table, width: int) -> tuple[list, list]:
    x = np.frombuffer(b"".join(table.column("vectors").to_pylist()), "<i4").reshape(-1, width)
    return x.min(0).astype(float).tolist(), x.max(0).astype(float).tolist()


class _Search:
    def __init__(self, rows: DataFrame, every: int):
        """``rows`` (vec_id, label, x) with all values present."""
        self.spark = rows.sparkSession
        self.folder, self.steps = work_path(self.spark, "hard-negatives"), 0
        least, largest, width = rows.agg(F.min(F.array_min("x")), F.max(F.array_max("x")), F.max(F.size("x"))).first()
        self.width = width = max(1, width or 0)
        least, largest = least or 0, largest or 0
        if width * max(abs(least), abs(largest), 1) ** 2 * BLOCK_ROWS >= 2 ** 53 or largest - least >= 2 ** 31:
            raise ValueError(f"components from {least} to {largest} are too large for exact scores")

        def place(batches):
            for batch in batches:
                x = matrix(batch.column("x"), width)
                keys = hilbert_keys(((x - least) << CURVE_BITS) // (largest - least + 1), CURVE_BITS)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch.column("vec_id"), "label": batch.column("label"),
                    "place": pa.array([k.tobytes() for k in keys], pa.binary()),
                    "vectors": pa.array([v.tobytes() for v in x.astype("<i4")], pa.binary())})

        placed = rows.mapInArrow(place, "vec_id long, label long, place binary, vectors binary")
        self.rows = dense_ids(placed, ["place", "vec_id"], "row", start=0).drop("place")

        def pack(table: pa.Table) -> pa.Table:
            table = table.sort_by([("vec_id", "ascending"), ("row", "ascending")])
            low, high = _zone(table, width)
            return pa.Table.from_pylist([{
                "block": table.column("row")[0].as_py() // BLOCK_ROWS, "rows": table.column("row").to_pylist(),
                "ids": table.column("vec_id").to_pylist(), "labels": table.column("label").to_pylist(),
                "vectors": b"".join(table.column("vectors").to_pylist()), "low": low, "high": high}],
                schema=pa.schema([("block", pa.int64()), *[(c, pa.list_(pa.int64())) for c in ("rows", "ids", "labels")],
                                  ("vectors", pa.binary()), *[(c, pa.list_(pa.float64())) for c in ("low", "high")]]))

        self.blocks = self.stored(self.rows.groupBy(F.floor(F.col("row") / BLOCK_ROWS).alias("block")).applyInArrow(
            pack, "block long, rows array<long>, ids array<long>, labels array<long>, vectors binary, "
                  "low array<double>, high array<double>"))
        anchors = dense_ids(self.rows.filter(F.col("vec_id") % every == 0), ["row"], "number", start=0)
        self.anchors = self.stored(anchors.withColumn("chunk", F.floor(F.col("number") / CHUNK_ANCHORS).cast("int"))
                                   .drop("number"))

    def stored(self, rows: DataFrame) -> DataFrame:
        self.steps += 1
        path = f"{self.folder}/{self.steps}"
        rows.write.parquet(path)
        return self.spark.read.parquet(path)

    def best(self, anchors: DataFrame, same_label: bool, most: int) -> DataFrame:
        """(row, window, score, vec_id): of each anchor and window, the ``most`` best rows.

        ``anchors`` has the windows as arrays ``low`` and ``high`` of scores.
        """
        width = self.width

        def zone(table: pa.Table) -> pa.Table:
            low, high = _zone(table, width)
            ends = [[v for name in names for vs in table.column(name).to_pylist() for v in vs] for names in (["low"], ["high"])]
            return pa.Table.from_pydict({
                "chunk": table.column("chunk")[:1], "a_low": pa.array([low]), "a_high": pa.array([high]),
                "least": pa.array([min(ends[0])]), "largest": pa.array([max(ends[1])])})

        chunks = self.stored(anchors.groupBy("chunk").applyInArrow(
            zone, "chunk int, a_low array<double>, a_high array<double>, least double, largest double"))
        n_chunks, n_blocks = chunks.count(), self.blocks.count()
        parts = max(1, -(-n_blocks // TASK_BLOCKS), min(n_blocks, -(-shuffle_partitions(anchors) // max(1, n_chunks))))
        # Zone maps meet zone maps here: a row for each block, not for each vector.
        needed = (self.blocks.select("block", F.col("low").alias("b_low"), F.col("high").alias("b_high"))
                  .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(max(0, n_chunks - 1)))))
                  .join(chunks, "chunk")
                  .filter((_bound(F.greatest, "a", "b") >= F.col("least")) & (_bound(F.least, "a", "b") <= F.col("largest")))
                  .select("chunk", "block"))
        names = [part.split()[0] for part in _ITEM.split(", ")]
        blocks = self.blocks.join(needed, "block").withColumn("part", (F.col("block") % parts).cast("int"))
        own = anchors.select(
            "chunk", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.lit(-1).cast("long").alias("block"),
            F.array("row").alias("rows"), F.array("vec_id").alias("ids"), F.array("label").alias("labels"),
            "vectors", "low", "high")

        def search(batches):
            key, waiting, windows = None, [], None
            for batch in batches:
                for item in batch.to_pylist():
                    if (item["chunk"], item["part"]) != key:
                        if windows is not None:
                            yield windows.found()
                        key, waiting, windows = (item["chunk"], item["part"]), [], None
                    if item["block"] < 0:
                        waiting.append(item)
                        continue
                    if windows is None:
                        windows, waiting = _Windows(waiting, width, same_label, most), []
                    windows.search(item)
            if windows is not None:
                yield windows.found()

        task = (F.col("chunk") * parts + F.col("part")).cast("int")
        found = (own.select(*names).unionByName(blocks.select(*names)).repartitionById(max(1, n_chunks * parts), task)
                 .sortWithinPartitions("chunk", "part", "block")
                 .mapInArrow(search, "row long, window int, score long, vec_id long"))
        ranked = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("order"), "vec_id"))), 1, most)
        return self.stored(found.groupBy("row", "window").agg(ranked.alias("best")))


def hard_negatives(embeddings: DataFrame, *, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                   every: int = 50, positives: int = 5, negatives: int = 3, percents: tuple[int, int] = (50, 95),
                   steps: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Anchors are the rows whose id is divisible by ``every``. An anchor's positives are
    the rows of its label with the highest scores; for each of them the negatives are the
    best rows of other labels whose score lies within ``percents`` of the positive's. A
    score is the inner product of the vectors in units of 1/``steps``, rounded down; ties
    go to the smaller id. All rows are searched exactly.

    Rows with a NULL id, label or vector or a NULL or non-finite component take no part;
    short vectors are filled up with zeros. Repeated rows count each, also as partners of
    one another. Other columns are ignored. An anchor without positives or without rows
    in its windows gives no row.
    """
    rows = embeddings.filter(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & usable(vector)).select(
        F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"), scaled(vector, steps).alias("x"))
    search = _Search(rows, every)
    anchors = search.anchors
    open_end = F.array(F.lit(float("inf")))
    near = search.best(anchors.withColumns({"low": F.transform(open_end, lambda x: -x), "high": open_end}), True, positives)

    share = lambda percent, score: F.lit(percent) * score / 100
    windows = search.stored(anchors.join(near.select("row", F.col("best").alias("near")), "row").withColumns({
        "low": F.transform("near", lambda p: F.ceil(share(percents[0], -p["order"])).cast("double")),
        "high": F.transform("near", lambda p: F.floor(share(percents[1], -p["order"])).cast("double"))}))
    found = search.best(windows, False, negatives)
    return (windows.select("row", F.col("vec_id").alias("anchor_id"), "near").join(found, "row")
            .withColumn("positive", F.get("near", F.col("window")))
            .select("anchor_id", "positive", F.posexplode("best").alias("at", "negative"))
            .select("anchor_id", F.col("positive.vec_id").alias("positive_id"), (F.col("at") + 1).cast("int").alias("rank"),
                    F.col("negative.vec_id").alias("negative_id"), (-F.col("positive.order")).alias("positive_score"),
                    (-F.col("negative.order")).alias("negative_score")))
