"""Words of whole text columns as numpy arrays.

The functions here work on one Arrow column at a time, inside a Spark task: a
block of texts becomes one array of 64-bit word hashes plus the position of each
text's first word. Two words get the same hash only if their lower-cased bytes
are equal, up to collisions of a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once; a longer text forms a block of its own.
BLOCK_BYTES = 4_000_000

_BYTES = np.arange(256)
# A-Z in lower case; every other byte, also of multi-byte characters, unchanged.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
# Word characters when words are split at white space only.
NOT_SPACE = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
# Word characters when words are runs of digits, ASCII letters and all non-ASCII.
ALPHANUMERIC = (((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122))
                | (_BYTES >= 128))

_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = np.array([1], dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (a bijection)."""
    values = values.astype(np.uint64, copy=True)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def _powers_to(length: int) -> np.ndarray:
    global _powers
    if len(_powers) < length:
        steps = np.full(max(length, 2 * len(_powers)), _BASE, dtype=np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
    return _powers


def text_blocks(batch: pa.RecordBatch, text: str,
                limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of whole rows holding about ``limit`` bytes of text each."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0))
    block = np.cumsum(sizes, dtype=np.int64) // limit
    edges = np.flatnonzero(np.diff(block)) + 1
    for start, end in zip([0, *edges], [*edges, batch.num_rows]):
        if end > start:
            yield batch.slice(start, end - start)


def word_hashes(texts: pa.Array, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of all words, index of each text's first word and of the end).

    ``is_word`` marks the byte values that belong to words. A NULL text has no
    words, and no word reaches from one text into the next.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if len(texts) == 0 or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = LOWER[np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]]
    offsets = offsets - offsets[0]
    inside = is_word[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    starts[edges] = inside[edges]
    starts = np.flatnonzero(starts)
    if len(starts) == 0:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    # Word bytes alone, one word after the other, each with its place in the word.
    letters = np.flatnonzero(inside)
    first = np.searchsorted(letters, starts)
    lengths = np.diff(first, append=len(letters))
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    values = _BYTE_VALUES[data[letters]] * _powers_to(int(lengths.max()))[place]
    return mix(np.add.reduceat(values, first)), np.searchsorted(starts, offsets)
