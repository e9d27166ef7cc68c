"""Removal of training documents that contain passages of a benchmark.

The words of each block of training texts are put into a suffix array. Every
suffix of every benchmark text is then looked up in it by binary search, one
word deeper at a time, which gives all places where at least ``window`` words of
a benchmark text stand verbatim. Places that continue each other are joined, so
that each match is as long as the texts agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.words import ALPHANUMERIC, text_blocks, word_hashes
from ledgerlens.session import work_path

# Bytes of benchmark text searched in one pass over the training texts.
TEST_BLOCK_BYTES = 32_000_000

MATCH = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("item_word", T.LongType()),
    T.StructField("doc_word", T.LongType()),
    T.StructField("n_words", T.LongType()),
])
_ARROW_MATCH = pa.list_(pa.struct([("item_id", pa.string()), ("item_word", pa.int64()),
                                   ("doc_word", pa.int64()), ("n_words", pa.int64())]))


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes of ``words`` (32-bit values), ordered by
    their first ``depth`` words at least.

    Prefix doubling: the first sort compares two words, each later one twice as
    many as before, and only among suffixes that are still tied.
    """
    n = len(words)
    following = np.zeros(n, np.uint64)
    following[:-1] = words[1:]
    keys = (words.astype(np.uint64) << np.uint64(32)) | following
    order = np.argsort(keys)
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    slots = np.arange(n)
    keys = keys[order]
    compared = 2
    while True:
        new = np.ones(len(slots), bool)
        new[1:] = keys[1:] != keys[:-1]
        heads = np.flatnonzero(new)
        sizes = np.diff(heads, append=len(slots))
        rank[order[slots]] = np.repeat(slots[heads], sizes)
        slots = slots[np.repeat(sizes > 1, sizes)]
        if compared >= depth or len(slots) == 0:
            return order
        tied = order[slots]
        keys = rank[tied] * (n + 1) + rank[np.minimum(tied + compared, n)] + 1
        by_key = np.argsort(keys)
        order[slots] = tied[by_key]
        keys = keys[by_key]
        compared *= 2


def _narrow(words, order, low, high, depth, wanted):
    """The part of each range ``[low, high)`` of the suffix array whose suffixes
    have the word ``wanted`` at ``depth``."""
    last = len(words) - 1

    def bound(strict):
        a, b = low.copy(), high.copy()
        while (open_ := a < b).any():
            middle = (a + b) >> 1
            found = words[np.minimum(order[np.minimum(middle, last)] + depth, last)]
            right = open_ & ((found <= wanted) if strict else (found < wanted))
            a = np.where(right, middle + 1, a)
            b = np.where(open_ & ~right, middle, b)
        return a

    return bound(False), bound(True)


class _Benchmark:
    """Words of a block of benchmark texts and the windows that start at each."""

    def __init__(self, ids: list[str | None], texts: list[str | None], window: int):
        self.ids = ids
        self.words, first = word_hashes(pa.array(texts, pa.string()), ALPHANUMERIC)
        counts = np.diff(first)
        self.item = np.repeat(np.arange(len(ids)), counts)
        self.place = np.arange(len(self.words)) - np.repeat(first[:-1], counts)
        length = np.minimum(counts, window)[self.item]
        self.start = np.flatnonzero(self.place + length <= counts[self.item])
        self.length = length[self.start]

    def find(self, hashes: np.ndarray, first: np.ndarray) -> dict[int, list[tuple]]:
        """Matches by text: (item id, word in the item, word in the text, words)."""
        if len(hashes) == 0 or len(self.start) == 0:
            return {}
        # A zero after each text keeps matches inside it.
        at = np.arange(len(hashes)) + np.repeat(np.arange(len(first) - 1), np.diff(first))
        full = np.zeros(len(hashes) + len(first) - 1, np.uint64)
        full[at] = hashes | np.uint64(1)
        words = (full >> np.uint64(32)).astype(np.uint32)
        order = suffix_array(words, int(self.length.max()))
        tests = self.words | np.uint64(1)
        low, high = np.zeros(len(self.start), np.int64), np.full(len(self.start), len(words))
        alive = np.arange(len(self.start))
        for depth in range(int(self.length.max())):
            alive = alive[(self.length[alive] > depth) & (low[alive] < high[alive])]
            if len(alive) == 0:
                break
            wanted = (tests[self.start[alive] + depth] >> np.uint64(32)).astype(np.uint32)
            low[alive], high[alive] = _narrow(words, order, low[alive], high[alive], depth, wanted)
        number = np.where(low < high, high - low, 0)
        query = np.repeat(np.arange(len(self.start)), number)
        inner = np.arange(len(query)) - np.repeat(np.cumsum(number) - number, number)
        place = order[low[query] + inner]
        # The array compares 32 bits of each word; the other bits are compared here.
        same = np.ones(len(query), bool)
        for depth in range(int(self.length.max())):
            part = np.flatnonzero(same & (self.length[query] > depth))
            same[part] = full[place[part] + depth] == tests[self.start[query[part]] + depth]
        query, place = query[same], place[same]
        ends = first[1:] + np.arange(1, len(first))
        doc = np.searchsorted(ends, place, side="right")
        item, item_word = self.item[self.start[query]], self.place[self.start[query]]
        doc_word = place - first[doc] - doc
        shift = doc_word - item_word
        by = np.lexsort((item_word, shift, item, doc))
        doc, item, item_word, doc_word, shift, length = (
            x[by] for x in (doc, item, item_word, doc_word, shift, self.length[query]))
        new = np.ones(len(doc), bool)
        new[1:] = ((np.diff(doc) != 0) | (np.diff(item) != 0) | (np.diff(shift) != 0)
                   | (np.diff(item_word) != 1))
        heads = np.flatnonzero(new)
        found: dict[int, list[tuple]] = {}
        for head, runs in zip(heads, np.diff(heads, append=len(doc))):
            found.setdefault(int(doc[head]), []).append(
                (self.ids[item[head]], int(item_word[head]), int(doc_word[head]),
                 int(length[head] + runs - 1)))
        return found


def _blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[tuple[list, list]]:
    """The benchmark, streamed through the driver in blocks of bounded size; one
    empty block if there is none."""
    ids, texts, size, any_block = [], [], 0, False
    rows = benchmark.select(F.col(item_id).cast("string"), F.col(text)).toLocalIterator()
    for item, words in rows:
        ids.append(item)
        texts.append(words)
        size += len(words or "")
        if size >= TEST_BLOCK_BYTES:
            yield ids, texts
            ids, texts, size, any_block = [], [], 0, True
    if ids or not any_block:
        yield ids, texts


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, *, text: str = "text",
                      item_id: str = "item_id", item_text: str = "text", window: int = 10,
                      keep: list[str] | None = None) -> DataFrame:
    """``documents`` with ``n_words`` and ``matches``, every verbatim match of at
    least ``window`` words with a benchmark text.

    Words are runs of letters, digits and non-ASCII characters, compared without
    regard to the case of A-Z. A benchmark text of fewer than ``window`` words
    matches as a whole; one without words matches nothing. A match names the
    item, the first word in the item and in the document (from 0) and its length;
    matches of a repeated passage are listed once for each place. NULL texts have
    no words and no matches. Columns of ``documents`` called ``n_words`` or
    ``matches`` are replaced. ``keep`` names the input columns to return (all by
    default), so that texts need not be carried along.

    The benchmark is the query set: it is sent to all tasks in blocks of bounded
    size, one after the other, each searched in a pass of its own. The training texts
    are neither shuffled nor gathered.
    """
    spark = documents.sparkSession
    keep = [c for c in (keep or documents.columns) if c not in ("n_words", "matches")]
    out = documents.select(*dict.fromkeys([*keep, text])).withColumns({
        "n_words": F.lit(0).cast("long"),
        "matches": F.array().cast(T.ArrayType(MATCH))})

    def searching(shared):
        def search(batches):
            for batch in batches:
                for block in text_blocks(batch, text):
                    hashes, first = word_hashes(block.column(text), ALPHANUMERIC)
                    found = shared.value.find(hashes, first)
                    earlier = block.column("matches")
                    matches = [[] for _ in range(len(earlier))]
                    if pc.sum(pc.list_value_length(earlier)).as_py():
                        matches = [[tuple(m.values()) for m in ms] for ms in earlier.to_pylist()]
                    for row, new in found.items():
                        matches[row] = matches[row] + new
                    values = {name: block.column(name) for name in block.schema.names}
                    values["n_words"] = pa.array(np.diff(first), pa.int64())
                    values["matches"] = pa.array(
                        [[dict(zip(MATCH.names, m)) for m in ms] for ms in matches], _ARROW_MATCH)
                    yield pa.RecordBatch.from_pydict(values)
        return search

    shared, folder = None, work_path(spark, "benchmark-matches")
    for number, (ids, texts) in enumerate(_blocks(benchmark, item_id, item_text)):
        if shared is not None:
            # What an earlier block gave is stored, so that only one is in memory.
            out.write.parquet(f"{folder}/{number}")
            out = spark.read.parquet(f"{folder}/{number}")
            shared.destroy()
        shared = spark.sparkContext.broadcast(_Benchmark(ids, texts, window))
        out = out.mapInArrow(searching(shared), out.schema)
    return out.select(*keep, "n_words", "matches")


def matched_words(matches: str = "matches"):
    """Number of document words that lie in at least one match."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(
        m["doc_word"].alias("start"), (m["doc_word"] + m["n_words"]).alias("end"))))
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(spans, zero, lambda seen, span: F.struct(
        (seen["n"] + F.greatest(span["end"] - F.greatest(span["start"], seen["end"]),
                                F.lit(0))).alias("n"),
        F.greatest(seen["end"], span["end"]).alias("end")), lambda seen: seen["n"])


def decontaminate(documents: DataFrame, benchmark: DataFrame, *, text: str = "text", **options) -> DataFrame:
    """The documents without a verbatim match with the benchmark, unchanged.

    Options are those of :func:`benchmark_matches`, except ``keep``. Columns may have
    any names, also those that the search itself uses.
    """
    names = documents.columns
    plain = documents.toDF(*[f"column_{at}" for at in range(len(names))])
    found = benchmark_matches(plain, benchmark, text=f"column_{names.index(text)}", **options)
    return found.filter(F.size("matches") == 0).select(*plain.columns).toDF(*names)
