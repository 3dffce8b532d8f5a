"""Words and their hashes, found in many texts at once.

A word is a longest run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; different numbers stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, np.uint64(base))
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class SpanHashes:
    """Hashes of any spans of a row of numbers; equal spans have equal hashes."""

    def __init__(self, values: np.ndarray):
        self._inverse = _powers(_INVERSE, len(values))
        terms = (values.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(values))[:-1]
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts on end, and each text's offset with the end of all. Null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Words of several texts: byte spans and the index of the text that holds each."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.bincount(self.row, minlength=len(self.offsets) - 1)

    def hashes(self) -> np.ndarray:
        return SpanHashes(self.data).of(self.starts, self.ends)


def find_words(texts: pa.Array) -> Words:
    data, offsets = text_bytes(texts)
    n = len(data)
    solid = np.zeros(n + 2, dtype=bool)
    solid[1:-1] = ~_SPACE[data]
    edge = np.zeros(n + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(solid[1:] & (~solid[:-1] | edge))
    starts = starts[starts < n]
    ends = np.flatnonzero(solid[:-1] & (~solid[1:] | edge))
    return Words(data, offsets, starts, ends, np.searchsorted(offsets, starts, side="right") - 1)


def shingles(hashes: np.ndarray, row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of runs of ``size`` words inside one text, and the text of each.

    A text of fewer words has one run of all its words.
    """
    n = len(hashes)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    counts = np.bincount(row)
    firsts = np.cumsum(counts) - counts
    starts = np.arange(n)
    ends = starts + size
    last = (firsts + counts)[row]
    short = (counts[row] < size) & (starts == firsts[row])
    whole = (ends <= last) | short
    ends = np.minimum(ends, last)
    return SpanHashes(hashes).of(starts[whole], ends[whole]), row[whole]
