"""Token ids of a corpus as compact binary files.

Ids are replaced by their frequency rank, so that most of them fit one byte, and
written with one to four bytes each. Two bits per id say how many; they stand in
control bytes of their own, apart from the data, so that a reader finds all
lengths, and from them all positions, by one table lookup on the control bytes.

A folder holds two Parquet tables: ``ranks`` (the id of each rank) and ``ids``, one
row per document in ascending order of ``doc_id``: control bytes, data bytes, the
number of ids, and where the document starts within its file part.
"""

from __future__ import annotations

import os
import re
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.words import text_blocks
from ledgerlens.operators.sizing import partitions_for

# Words whose ids a Python worker remembers before it forgets those not in use; workers
# stay alive between jobs, several to an executor, and a word takes about 300 bytes.
REMEMBERED_WORDS = 400_000
# What str.split() takes for white space and tokenizers do not.
_NOT_SPACE = "\x1c\x1d\x1e\x1f"
_PLAIN_SPACE = re.compile(r"[ \t\n\r]+")
_encoders: dict[str, "WordEncoder"] = {}


class WordEncoder:
    """Ids of whole texts from a tokenizer that never joins words.

    The tokenizer must drop white space and mark the last id of each word with
    ``</w>``. Texts are split at white space and each word is encoded once; the result
    equals that of encoding the whole text.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        size = max(vocabulary.values()) + 1
        self.kind = np.dtype("<u2" if size <= 65536 else "<u4")
        self.ends = np.zeros(size, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {"": b""}
        self.used: set[str] = set()  # words met again after they were learned

    def _learn(self, words: list[str]) -> None:
        """Encode unknown words of letters together, all others one by one."""
        letters = [w for w in words if w.isalpha()]
        for start in range(0, len(letters), 1000):
            part = letters[start:start + 1000]
            ids = np.array(self.tokenizer.encode_batch_fast(
                [" ".join(part)], add_special_tokens=False)[0].ids, self.kind)
            ends = np.flatnonzero(self.ends[ids]) + 1
            if len(ends) == len(part):
                raw, ends = ids.tobytes(), (self.kind.itemsize * ends).tolist()
                for word, a, b in zip(part, [0, *ends], ends):
                    self.known[word] = raw[a:b]
        rest = [w for w in words if w not in self.known]
        for word, found in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self.known[word] = np.array(found.ids, self.kind).tobytes()

    def encode(self, texts: pa.Array | list[str | None]) -> list[np.ndarray]:
        """The ids of each text, as numbers of :attr:`kind`.

        Arrow splits the texts and numbers their distinct words, so that only these are
        looked up one by one; numpy then puts the ids of all words in a row.
        """
        texts = pc.fill_null(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()), "")
        if pc.any(pc.match_substring_regex(texts, f"[{_NOT_SPACE}]")).as_py():
            split = pa.array([_PLAIN_SPACE.split(text) if any(c in text for c in _NOT_SPACE) else text.split()
                              for text in texts.to_pylist()], pa.list_(pa.string()))
        else:
            split = pc.utf8_split_whitespace(texts)
        coded = split.flatten().dictionary_encode()
        words, codes = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), np.asarray(coded.indices)
        known = self.known
        distinct = set(words)
        new = distinct.difference(known)
        self.used |= distinct.difference(new)
        if len(known) > REMEMBERED_WORDS:
            # Most words never come back; those that did are kept, if they are not too many.
            if len(self.used) > REMEMBERED_WORDS // 2:
                self.used = distinct.difference(new)
            known = self.known = {"": b""} | {w: known[w] for w in self.used}
        # Punctuation at the end of a word is encoded apart from its letters.
        parts, stems = set(), {}
        for word in new:
            if not word[-1].isalnum():
                stem = word.rstrip(punctuation)
                if stem != word and stem.isalpha() and stem.lower().isalpha():
                    stems[word] = stem
                    parts.update((stem, word[len(stem):]))
                    continue
            parts.add(word)
        self._learn([p for p in parts if p not in known])
        for word, stem in stems.items():
            known[word] = known[stem] + known[word[len(stem):]]

        found = [known[word] for word in words]
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // self.kind.itemsize
        starts = np.cumsum(lengths) - lengths
        ends = np.concatenate([[0], np.cumsum(lengths[codes])])
        shift = starts[codes] - ends[:-1]
        ids = np.frombuffer(b"".join(found), self.kind)[np.arange(ends[-1]) + np.repeat(shift, lengths[codes])]
        offsets = np.asarray(split.offsets) - split.offsets[0].as_py()
        return np.split(ids, ends[offsets[1:-1]]) if len(texts) else []


def _encoder(path: str) -> WordEncoder:
    """The encoder that this worker keeps from task to task."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def _forget_encoders() -> None:
    """Free a worker's memory in the steps after encoding; idle workers live on for a
    while, and with the words of them all an executor could run out of memory."""
    _encoders.clear()


def _slots(counts: np.ndarray) -> tuple[np.ndarray, int]:
    """Places of all values when each row starts at a multiple of four, and their number."""
    room = -(-counts // 4) * 4
    shift = np.cumsum(room) - room - (np.cumsum(counts) - counts)
    return np.arange(counts.sum()) + np.repeat(shift, counts), int(room.sum())


def pack_rows(values: np.ndarray, counts: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    """Control bytes and data bytes of each row of unsigned 32-bit values, least byte first.

    ``values`` holds all rows one after the other, ``counts`` the length of each.
    """
    values = np.ascontiguousarray(values, "<u4")
    extra = ((values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF))
    slots, room = _slots(counts)
    control = np.zeros(room, np.uint8)
    control[slots] = extra
    control = np.bitwise_or.reduce(control.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8), axis=1).tobytes()
    width = int(extra.max(initial=0)) + 1
    data = values.view(np.uint8).reshape(-1, 4)[:, :width][np.arange(width) <= extra[:, None]].tobytes()
    ends = np.cumsum(counts)
    data_ends = np.concatenate([[0], np.cumsum(extra + np.int64(1))])[ends].tolist()
    control_ends = np.cumsum(-(-counts // 4)).tolist()
    return ([control[a:b] for a, b in zip([0, *control_ends], control_ends)],
            [data[a:b] for a, b in zip([0, *data_ends], data_ends)])


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """(control bytes, data bytes) of one row, as in :func:`pack_rows`."""
    control, data = pack_rows(values, np.array([len(values)]))
    return control[0], data[0]


# Lengths in bytes of the four values that one control byte describes.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8) + 1


def unpack_rows(control: bytes, data: bytes, counts: np.ndarray) -> np.ndarray:
    """All values of the rows whose bytes, one row after the other, these are."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[_slots(counts)[0]]
    out = np.zeros((len(lengths), 4), np.uint8)
    width = int(lengths.max(initial=1))
    out[:, :width][np.arange(width) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").reshape(-1)


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` values that :func:`pack` turned into these bytes."""
    return unpack_rows(control, data, np.array([count]))


def write_token_ids(documents: DataFrame, folder: str, tokenizer: str, *, end_id: int,
                    doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every text and write its ids, ``end_id`` last, below ``folder``.

    ``tokenizer`` is the path of a tokenizer file as in :class:`WordEncoder`. A NULL
    or empty text has only the end id. Repeated rows are all written, rows with a
    NULL ``doc_id`` first; other columns are ignored. Each text is encoded once: the
    ids are written in their own numbers, counted, then renumbered by rank.
    """
    spark = documents.sparkSession

    def encode(batches):
        encoder = _encoder(tokenizer)
        end = np.array([end_id], encoder.kind).tobytes()
        for batch in batches:
            for block in text_blocks(batch, text):
                ids = encoder.encode(block.column(text))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": block.column(doc_id).cast(pa.int64()),
                    "n_ids": pa.array([len(x) + 1 for x in ids], pa.int64()),
                    "raw": pa.array([x.tobytes() + end for x in ids], pa.binary())})

    documents.select(doc_id, text).mapInArrow(
        encode, "doc_id long, n_ids long, raw binary").write.parquet(f"{folder}/encoded")
    encoded = spark.read.parquet(f"{folder}/encoded")

    def values(block):
        """All ids of a block's rows, one row after the other, and the length of each row."""
        counts, raw = np.asarray(block.column("n_ids")), b"".join(block.column("raw").to_pylist())
        return np.frombuffer(raw, "<u2" if len(raw) == 2 * counts.sum() else "<u4"), counts

    def count(batches):
        _forget_encoders()
        seen = np.zeros(0, np.int64)
        for batch in batches:
            for block in text_blocks(batch, "raw"):
                new = np.bincount(values(block)[0], minlength=len(seen))
                new[:len(seen)] += seen
                seen = new
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"id": pa.array(at, pa.int64()), "n": pa.array(seen[at], pa.int64())})

    # One row per vocabulary entry at most, whatever the size of the corpus.
    counts = (encoded.select("n_ids", "raw").mapInArrow(count, "id long, n long").groupBy("id")
              .agg(F.sum("n").alias("n")).toPandas().sort_values(["n", "id"], ascending=[False, True]))
    spark.createDataFrame([(r, int(i)) for r, i in enumerate(counts["id"])], "rank long, id long") \
        .coalesce(1).write.parquet(f"{folder}/ranks")
    rank = np.zeros(int(counts["id"].max() if len(counts) else 0) + 1, np.uint32)
    rank[counts["id"].to_numpy(np.int64)] = np.arange(len(counts))
    ranks = spark.sparkContext.broadcast(rank)

    # Bounds of the file parts, found on the ids alone, so that only the packed ids
    # are made and moved, and made once.
    parts = partitions_for(encoded)
    bounds = np.unique(encoded.approxQuantile("doc_id", [k / parts for k in range(1, parts)], 0.1 / parts))

    def shrink(batches):
        _forget_encoders()
        for block in (block for batch in batches for block in text_blocks(batch, "raw")):
            ids, counts = values(block)
            control, data = pack_rows(ranks.value[ids], counts)
            known = pc.fill_null(block.column("doc_id"), np.iinfo(np.int64).min)
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(np.searchsorted(bounds, np.asarray(known), side="right"), pa.int32()),
                "doc_id": block.column("doc_id"), "n_ids": block.column("n_ids"),
                "control": pa.array(control, pa.binary()), "data": pa.array(data, pa.binary())})

    def place(batches):
        start = 0
        for batch in batches:
            counts = np.asarray(batch.column("n_ids"))
            starts = start + np.cumsum(counts) - counts
            start += int(counts.sum())
            yield pa.RecordBatch.from_pydict({
                "part_start": pa.array(starts, pa.int64()),
                **{c: batch.column(c) for c in batch.schema.names}})

    shape = "part int, doc_id long, n_ids long, control binary, data binary"
    (encoded.mapInArrow(shrink, shape).repartitionById(parts, "part")
     .sortWithinPartitions("doc_id").mapInArrow(place, f"part_start long, {shape}")
     .write.parquet(f"{folder}/ids"))


def read_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_ids, control, data) of every document in ``folder``;
    ``start`` is the number of ids of all documents before it."""
    rows = spark.read.parquet(f"{folder}/ids")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_ids", "control", "data")


def rank_ids(spark: SparkSession, folder: str) -> np.ndarray:
    """The token id of each rank; as long as the vocabulary at most."""
    ranks = spark.read.parquet(f"{folder}/ranks").toPandas().sort_values("rank")
    return ranks["id"].to_numpy(np.uint32)
