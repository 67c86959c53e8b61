"""Words of whole texts as flat numpy arrays, for operators that read texts in Arrow batches.

A word is a maximal run of bytes of a given class. Both word classes used here are closed
under UTF-8: every byte of a non-ASCII character belongs to the word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Texts are read in pieces of about this many bytes, which bounds a task's memory. A single
# longer text is one piece.
PIECE_BYTES = 512 << 10

_BYTES = np.arange(256)
#: Everything but space, tab, line feed, vertical tab, form feed and carriage return.
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Digits, letters and every byte of a non-ASCII character (A-Z included: lower-case first).
ALPHANUMERIC = (
    (_BYTES >= 0x80)
    | ((_BYTES >= 0x30) & (_BYTES <= 0x39))
    | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
)

_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


class Words(NamedTuple):
    """The words of consecutive texts: byte ranges in ``text``, and each text's word range."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # n_texts + 1 positions in start/end

    def of(self, i: int) -> slice:
        return slice(self.first[i], self.first[i + 1])


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts add up to about ``size`` bytes at most."""
    for batch in batches:
        if batch.num_rows:
            offsets = text_bytes(batch[column])[1]
            cut = 0
            while cut < batch.num_rows:
                upto = int(np.searchsorted(offsets, offsets[cut] + size, side="right")) - 1
                upto = min(max(upto, cut + 1), batch.num_rows)
                yield batch.slice(cut, upto - cut)
                cut = upto


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offset of each text in them; null is empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(offsets):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def words(column: pa.Array, of: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
    """Words of every text of a string column; ``lower`` maps A-Z to a-z first."""
    text, offsets = text_bytes(column)
    if lower:
        text = _LOWER[text]
    inside = np.zeros(len(text) + 2, bool)
    inside[1:-1] = of[text]
    edge = inside[1:] != inside[:-1]
    starts, ends = edge[:-1] & inside[1:-1], edge[1:] & inside[1:-1]
    cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(text))]
    starts[cuts] |= inside[cuts + 1]
    ends[cuts - 1] |= inside[cuts]
    start = np.flatnonzero(starts)
    return Words(text, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


class _Powers:
    """Powers of the hash base and of its inverse, grown as longer inputs come."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 1 << 16)
            cls.up, cls.down = (
                np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)]))
                for base in (_BASE, _BASE_INVERSE)
            )
        return cls.up[:n], cls.down[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (reversible)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_spans(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span ``values[start:end]``, equal for equal spans.

    One running sum serves all spans, so the cost does not depend on their lengths.
    """
    if not len(start):
        return np.empty(0, np.uint64)
    up, down = _Powers.upto(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=total[1:])
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


def hash_words(w: Words) -> np.ndarray:
    return hash_spans(_BYTE_CODES[w.text], w.start, w.end)


def windows(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of every run of ``size`` consecutive words of one text, and each run's text."""
    counts = np.maximum(np.diff(w.first) - size + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    skipped = np.cumsum(counts) - counts
    return np.arange(len(text)) - skipped[text] + w.first[:-1][text], text
