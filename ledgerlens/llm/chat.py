"""Conversations as token ids with a loss mask.

A conversation is rendered as text whose turns are marked by control strings. The
control strings are tokens of their own, so no other token reaches across them.
The text is encoded once, with the place of each token in it; a binary search of
these places among the sorted spans of the assistant's texts gives the mask.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.sizing import partitions_for

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Characters rendered at once. Longer conversations become several pieces, cut
# between turns, which changes no token.
PIECE_CHARS = 1_000_000

_ESCAPE, _UNESCAPE = re.compile(r"<(\^*)\|"), re.compile(r"<\^(\^*)\|")
_RENDERED = re.compile(f"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.DOTALL)
_tokenizers: dict = {}


def escape(text: str) -> str:
    """``text`` without any control string: ``<|`` gains a ``^``, ``<^|`` another one."""
    return _ESCAPE.sub(r"<^\1|", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"<\1|", text)


def load_tokenizer(path: str):
    """The byte-level tokenizer at ``path`` with the control strings added."""
    if path not in _tokenizers:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import AddedToken, Tokenizer
        tokenizer = Tokenizer.from_file(path)
        tokenizer.add_special_tokens([AddedToken(s, normalized=False) for s in (TURN, TEXT, END)])
        _tokenizers[path] = tokenizer
    return _tokenizers[path]


def render(turns: list[tuple[str, str]], learned: str) -> tuple[str, np.ndarray]:
    """(text, spans of the texts whose role is ``learned``) of (role, text) pairs."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == learned:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def loss_mask(offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which tokens, given by their start and end, lie in one of the sorted spans."""
    if len(spans) == 0:
        return np.zeros(len(offsets), bool)
    span = np.searchsorted(spans[:, 0], offsets[:, 0], side="right") - 1
    return (span >= 0) & (offsets[:, 1] <= spans[span, 1]) & (offsets[:, 0] < spans[span, 1])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(c).to_pylist() for c in batch.schema.names))


def format_conversations(conversations: DataFrame, tokenizer: str, *, learned: str = "assistant",
                         conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """(conv_id, piece, ids, loss): the token ids of each conversation and their mask.

    ``tokenizer`` is the path of a byte-level tokenizer file. Turns follow ``turn``,
    NULL first; turns with the same number follow role and text, and repeated rows
    stay. NULL texts and roles count as empty. A conversation has one row, or several
    (``piece`` ascending) if it is very long or was split between tasks; a NULL
    conversation id forms a conversation too. ``loss`` has a byte per id, 1 where the
    model learns. Other columns are ignored.
    """
    def encode(key, piece, turns):
        rendered, spans = render(turns, learned)
        found = load_tokenizer(tokenizer).encode(rendered, add_special_tokens=False)
        mask = loss_mask(np.array(found.offsets, np.int64).reshape(-1, 2), spans)
        return pa.RecordBatch.from_pydict({
            "conv_id": pa.array([key], pa.int64()), "piece": pa.array([piece], pa.int64()),
            "ids": pa.array([found.ids], pa.list_(pa.int32())),
            "loss": pa.array([mask.astype(np.uint8).tobytes()], pa.binary())})

    def pieces(batches):
        key, piece, turns, size = None, None, [], 0
        for row_key, number, row_role, row_text in _rows(batches):
            if turns and (row_key != key or size >= PIECE_CHARS):
                yield encode(key, piece, turns)
                turns, size = [], 0
            if not turns:
                key, piece = row_key, number
            turns.append((row_role, row_text))
            size += len(row_text)
        if turns:
            yield encode(key, piece, turns)

    rows = conversations.select(
        F.col(conversation).cast("long").alias("conv_id"), F.col(turn).cast("long").alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    order = ["conv_id", "turn", "role", "text"]
    # Dealing by turn as well splits a conversation that holds much of the table. The
    # row numbers that then replace the turns ascend over all tasks.
    return (rows.repartitionByRange(partitions_for(rows), "conv_id", "turn").sortWithinPartitions(*order)
            .withColumn("turn", F.monotonically_increasing_id()).select(*order)
            .mapInArrow(pieces, "conv_id long, piece long, ids array<int>, loss binary"))


def read_piece(ids: list[int], loss: bytes, tokenizer: str) -> tuple[str, list[tuple[str, str]], list[str]]:
    """(rendered text, its turns, the texts under the mask) of one formatted row."""
    decode = load_tokenizer(tokenizer).decode
    rendered = decode(ids, skip_special_tokens=False)
    turns = [(unescape(role), unescape(text)) for role, text in _RENDERED.findall(rendered)]
    mask = np.concatenate([[0], np.frombuffer(loss, np.uint8), [0]]).astype(np.int8)
    starts, ends = np.flatnonzero(np.diff(mask) == 1), np.flatnonzero(np.diff(mask) == -1)
    learned = [unescape(decode(ids[a:b], skip_special_tokens=False)) for a, b in zip(starts, ends)]
    return rendered, turns, learned


def conversation_digests(conversations: DataFrame, tokenizer: str) -> DataFrame:
    """Format all conversations, read them back and summarise each.

    ``turns_sha256`` covers role and text of every turn, a line feed after each;
    ``loss_sha256`` and ``loss_chars`` the texts under the mask. Equal digests of
    the input and of this result show that nothing was lost.
    """
    def digest(batches):
        key, state = None, None

        def close():
            n_turns, turns, loss_chars, loss, chars = state
            return pa.RecordBatch.from_pylist([{
                "conv_id": key, "n_turns": n_turns, "turns_sha256": turns.hexdigest(),
                "loss_chars": loss_chars, "loss_sha256": loss.hexdigest(), "formatted_chars": chars}],
                schema=pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                                  ("loss_chars", pa.int64()), ("loss_sha256", pa.string()),
                                  ("formatted_chars", pa.int64())]))

        for row_key, _, ids, loss in _rows(batches):
            if state is None or row_key != key:
                if state is not None:
                    yield close()
                key, state = row_key, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            rendered, turns, learned = read_piece(ids, loss, tokenizer)
            state[0] += len(turns)
            for role, text in turns:
                state[1].update(f"{role}\n{text}\n".encode())
            for text in learned:
                state[2] += len(text)
                state[3].update(text.encode())
            state[4] += len(rendered)
        if state is not None:
            yield close()

    formatted = format_conversations(conversations, tokenizer)
    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "piece")
            .mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long,"
                                " loss_sha256 string, formatted_chars long"))
