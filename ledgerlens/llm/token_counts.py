"""Exact token counts of every prefix of a text.

Cutting a text to a token budget usually means encoding it again and again. Here
the count of every prefix is found once, by dynamic programming over the bytes of
each word, and stored as steps: how much the count changes with each character.
The sum of all steps is the token count of the text, a partial sum that of a prefix.

The method rests on a property of byte-pair encoding: the tokens of a prefix are
those of a shorter prefix plus one last token, and exactly one last token is
possible next to its neighbour.
"""

from __future__ import annotations

import json
from array import array
from itertools import accumulate
from operator import sub
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import text_blocks

# Steps of distinct words that a Python worker collects before it forgets those that it
# has not met since the last time; it holds up to twice as many.
REMEMBERED_WORDS = 600_000

_SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Parts of a text whose tokens do not depend on their neighbours: a word with one
# space before it, one other space, or a longer run of spaces with the next word.
_PARTS = regex.compile(f"[{_SPACES}]{{2,}}[^{_SPACES}]*| ?[^{_SPACES}]+|[{_SPACES}]")
_RUN = regex.compile(f"[{_SPACES}]*")
# The split that byte-level tokenizers of this family make before merging.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_counters: dict[str, "PrefixCounter"] = {}


def _byte_letters() -> dict[str, int]:
    """The characters by which byte-level vocabularies write the 256 bytes:
    printable ones stand for themselves, the others for 256 and up, in order."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class PrefixCounter:
    """Prefix counts for a byte-level byte-pair tokenizer file (``.json``)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        letters = _byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        merges = [m if isinstance(m, list) else m.split(" ") for m in described["model"]["merges"]]
        # Tokens are numbered by the order in which merging makes them.
        self.number = {bytes([b]): b for b in range(256)}
        self.halves = [(b, b) for b in range(256)]
        self.merged: dict[tuple[int, int], int] = {}
        for left, right in merges:
            pair = (self.number[raw(left)], self.number[raw(right)])
            self.merged[pair] = len(self.halves)
            self.number.setdefault(raw(left) + raw(right), len(self.halves))
            self.halves.append(pair)
        # Tokens, and -1 for what only begins a token.
        self.begun = {token[:end]: -1 for token in self.number for end in range(1, len(token))} | self.number
        special = sorted((t["content"] for t in described["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.judged: dict[int, bool] = {}  # pairs of tokens met so far: can they be neighbours?
        self.latest: tuple[bytes, list[int], list[int], list[int]] = (b"", [0], [-1], [0])

    def _adjacent(self, left: int, right: int) -> bool:
        """Whether merging leaves these two tokens next to each other.

        Both are taken apart again, the later made one first. If at any stage the
        two tokens at the seam form a pair that would have been merged before the
        tokens around them were made, they could not have stayed apart.
        """
        made = len(self.halves)
        while True:
            pair = self.merged.get((left, right))
            if pair is not None and pair < made:
                return False
            if left < 256 and right < 256:
                return True
            if left > right:
                made, left = left, self.halves[left][1]
            else:
                made, right = right + 1, self.halves[right][0]

    def byte_counts(self, word: bytes) -> list[int]:
        """Tokens of each prefix of ``word``, in bytes, from the empty one on."""
        # What the word counted before has in common with this one need not be redone.
        before, counts, last, lowest = self.latest
        same = len(commonprefix((before, word)))
        counts, last, lowest = counts[:same + 1], last[:same + 1], lowest[:same + 1]
        begun, judged, low = self.begun.get, self.judged, lowest[-1]
        for end in range(same + 1, len(word) + 1):
            # No token that starts before ``low`` reaches this far or farther.
            while (token := begun(word[low:end])) is None:
                low += 1
            start = low
            while True:
                if token is not None and token >= 0:
                    if not start:
                        break
                    pair = last[start] << 32 | token
                    stays = judged.get(pair)
                    if stays is None:
                        stays = judged[pair] = self._adjacent(last[start], token)
                    if stays:
                        break
                start += 1
                token = begun(word[start:end])
            counts.append(counts[start] + 1)
            last.append(token)
            lowest.append(low)
        self.latest = word, counts, last, lowest
        return counts

    def char_counts(self, word: str) -> list[int]:
        """Tokens of each prefix of ``word``, in characters, without the empty one."""
        counts = self.byte_counts(word.encode())
        if word.isascii():
            return counts[1:]
        ends = accumulate(len(c.encode()) for c in word)
        return [counts[end] for end in ends]

    def _part(self, part: str) -> bytes:
        """Steps of a part of a text."""
        counts, before = [], 0
        for word in _WORDS.findall(part):
            own = self.char_counts(word)
            if word in ("'re", "'ve", "'ll"):
                own[1] = 2  # an apostrophe and a letter alone are two words
            counts += [before + c for c in own] if before else own
            before = counts[-1]
        # A run of spaces at the end of a prefix is one word; followed by another
        # word, its last space is not part of it.
        run = _RUN.match(part).end()
        if run > 1:
            counts[:run] = self.char_counts(part[:run])
        return array("b", map(sub, counts, [0, *counts])).tobytes()

    def steps(self, text: str) -> np.ndarray:
        """Change of the token count with each character of ``text``."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known, self.older = {}, self.known
        if len(self.judged) > REMEMBERED_WORDS:
            self.judged = {}
        if self.special is None or not self.special.search(text):
            return self._plain_steps(text)
        found, at = [], 0
        for match in self.special.finditer(text):
            # Up to its last character a special token is ordinary text.
            before = self._plain_steps(text[at:match.start()])
            partial = self._plain_steps(text[at:match.end() - 1])
            whole = int(before.sum(dtype=np.int64)) + 1 - int(partial.sum(dtype=np.int64))
            found += [partial, np.array([whole], np.int8)]
            at = match.end()
        return np.concatenate([*found, self._plain_steps(text[at:])])

    def _plain_steps(self, text: str) -> np.ndarray:
        """Steps of a text without special tokens."""
        known, older, parts = self.known, self.older, _PARTS.findall(text)
        for part in sorted(set(parts).difference(known)):
            known[part] = older.get(part) or self._part(part)
        return np.frombuffer(b"".join(map(known.__getitem__, parts)), np.int8)


def _counter(path: str) -> PrefixCounter:
    if path not in _counters:
        _counters[path] = PrefixCounter(path)
    return _counters[path]


def tokens_before(steps: bytes, end: int) -> int:
    """Token count of the first ``end`` characters of a text with these steps."""
    return int(np.frombuffer(steps, np.int8)[:end].sum(dtype=np.int64))


def longest_prefix(steps: bytes, budget: int) -> int:
    """Characters of the longest prefix that has at most ``budget`` tokens."""
    fits = np.flatnonzero(np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64) <= budget)
    return int(fits[-1]) + 1 if len(fits) else 0


def prefix_counts(documents: DataFrame, tokenizer: str, *, text: str = "text", budget: int = 512,
                  keep: list[str] | None = None) -> DataFrame:
    """``documents`` with ``n_tokens``, ``fitting_chars`` and ``token_steps``.

    ``tokenizer`` is the path of a byte-level tokenizer file; counts equal those of
    encoding without added tokens. ``token_steps`` holds a byte per character, for
    :func:`tokens_before` and :func:`longest_prefix`; ``fitting_chars`` is the length of
    the longest prefix within ``budget``. NULL texts count as empty. Every row is
    handled on its own. ``keep`` names the input columns to return (all but ``text``
    by default); those with the names of the results are replaced.
    """
    own = {"n_tokens": "long", "fitting_chars": "long", "token_steps": "binary"}
    keep = [c for c in (keep or [c for c in documents.columns if c != text]) if c not in own]
    rows = documents.select(*keep, F.col(text).alias("_text"))

    def count(batches):
        counter = _counter(tokenizer)
        for batch in batches:
            for block in text_blocks(batch, "_text"):
                steps = [counter.steps(text or "") for text in block.column("_text").to_pylist()]
                yield pa.RecordBatch.from_pydict({
                    **{c: block.column(c) for c in keep},
                    "n_tokens": pa.array([int(s.sum(dtype=np.int64)) for s in steps], pa.int64()),
                    "fitting_chars": pa.array([longest_prefix(s, budget) for s in steps], pa.int64()),
                    "token_steps": pa.array([s.tobytes() for s in steps], pa.binary())})

    schema = rows.select(*keep, *[F.lit(None).cast(t).alias(c) for c, t in own.items()]).schema
    return rows.mapInArrow(count, schema)
