"""Fingerprints of documents by winnowing.

The hashes of all runs of ``gram`` characters are taken in order; from every
window of ``window`` neighbouring hashes the smallest is chosen, the rightmost
if there are several. Two texts that share ``gram + window - 1`` characters on
end therefore share a fingerprint of that passage, and its position in each
text says where it is.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.batches import add_columns, pieces
from tidemark.llm.words import SpanHashes

#: Any 15 characters on end in common are found, so even short texts that share most of their words are alike.
GRAM, WINDOW = 8, 8
#: Bytes of text that are compared at once: hashes and sums take many times as much memory as the text.
COMPARED_BYTES = 256 << 10
FINGERPRINT = T.ArrayType(T.StructType([T.StructField("hash", T.LongType()), T.StructField("position", T.IntegerType())]))


def chosen(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions of the rightmost smallest hash of every window; all hashes are one window if they are fewer."""
    n = len(hashes)
    width, best = 1, np.arange(n)
    while width < min(window, n):
        step = min(width, min(window, n) - width)
        left, right = best[:-step], best[step:]
        best = np.where(hashes[right] <= hashes[left], right, left)
        width += step
    return np.unique(best)


def _chosen_runs(texts: list[str], gram: int, window: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """The chosen hashes of each text and their positions."""
    letters = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    spans, first, found = SpanHashes(letters), 0, []
    for size in map(len, texts):
        starts = np.arange(first, first + max(size - gram, 0) + 1 if size else first)
        own = spans.of(starts, np.minimum(starts + gram, first + size))
        at = chosen(own, window)
        found.append((own[at], at))
        first += size
    return found


def _fingerprints(texts: pa.Array, gram: int, window: int) -> list[pa.Array]:
    hashes, places = zip(*_chosen_runs(pc.fill_null(texts, "").to_pylist(), gram, window))
    values = pa.StructArray.from_arrays(
        [pa.array(np.concatenate(hashes).view(np.int64)), pa.array(np.concatenate(places), pa.int32())],
        names=["hash", "position"])
    return [pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, hashes)]), pa.int32()), values)]


def fingerprint(df: DataFrame, text: str = "text", into: str = "fingerprint", gram: int = GRAM, window: int = WINDOW,
                drop: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with the chosen hashes of each text and their positions, in order of position.

    A text shorter than ``gram`` characters is one run; a null or empty text has
    an empty fingerprint.
    """
    return add_columns(df, text, lambda texts: _fingerprints(texts, gram, window),
                       [T.StructField(into, FINGERPRINT)], drop)


def likeness(one: Column, other: Column) -> Column:
    """Share of the hashes of two fingerprints that both have, from 0 to 1; two empty ones are alike."""
    both, any_ = F.array_intersect(one["hash"], other["hash"]), F.array_union(one["hash"], other["hash"])
    return F.coalesce(F.try_divide(F.size(both), F.size(any_)), F.lit(1.0))


def as_text(fingerprint_: Column) -> Column:
    """The entries as eight characters of base64 each: 40 bits of the hash, and 8 for how far the entry is from the one before.

    Entries are at most ``window`` places apart, so this takes windows of up to 256 hashes.
    """
    def entry(x: Column, i: Column) -> Column:
        before = F.coalesce(F.get(fingerprint_, i - 1)["position"], F.lit(-1))
        return F.concat(F.substring(F.lpad(F.hex(x["hash"]), 16, "0"), 1, 10), F.lpad(F.hex(x["position"] - before - 1), 2, "0"))

    # Spark breaks base64 into lines of 76 characters.
    return F.translate(F.base64(F.unhex(F.array_join(F.transform(fingerprint_, entry), ""))), "\r\n", "")


def _written(runs: list[tuple[np.ndarray, np.ndarray]]) -> pa.Array:
    """The fingerprints as :func:`as_text` gives them."""
    hashes = np.concatenate([h for h, _ in runs])
    gaps = np.concatenate([np.diff(at, prepend=-1) - 1 for _, at in runs])
    entries = np.empty((len(hashes), 6), np.uint8)
    entries[:, :5] = hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :5]
    entries[:, 5] = gaps
    ends = np.cumsum([0, *(8 * len(h) for h, _ in runs)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(runs), pa.py_buffer(ends), pa.py_buffer(base64.b64encode(entries.tobytes())))


def _share(one: np.ndarray, other: np.ndarray) -> float:
    one, other = np.unique(one), np.unique(other)
    both = len(np.intersect1d(one, other, assume_unique=True))
    return both / (len(one) + len(other) - both) if len(one) or len(other) else 1.0


def _small_pieces(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[pa.RecordBatch]:
    for column in columns:
        batches = pieces(batches, column, COMPARED_BYTES)
    return batches


def compare_texts(df: DataFrame, text: str, written: tuple[str, ...], near: tuple[str, ...], gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """``df`` with fingerprints as text and likenesses in place of the texts they come from.

    For each column in ``written`` there is ``{column}_fingerprint``, as
    :func:`as_text` gives it, and for each in ``near`` there is
    ``near_{column}``, its :func:`likeness` to the column ``text``. All of it is
    done in one step, a few texts at a time, so no fingerprint of a whole
    partition is ever held. Nulls count as empty texts.
    """
    if written and window > 256:
        raise ValueError(f"fingerprints with windows of over 256 hashes can't be written as text, window is {window}")
    columns = list(dict.fromkeys([text, *written, *near]))
    new = [T.StructField(f"{c}_fingerprint", T.StringType()) for c in written] + [T.StructField(f"near_{c}", T.DoubleType()) for c in near]
    kept = [f for f in df.schema.fields if f.name not in columns]
    names = [f.name for f in kept + new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _small_pieces(batches, columns):
            texts = {c: pc.fill_null(piece.column(c), "").to_pylist() for c in columns}
            different = list(dict.fromkeys(chain.from_iterable(texts.values())))
            found = dict(zip(different, _chosen_runs(different, gram, window)))
            spelt = [_written([found[t] for t in texts[c]]) for c in written]
            alike = [[_share(found[a][0], found[b][0]) for a, b in zip(texts[text], texts[c])] for c in near]
            yield pa.RecordBatch.from_arrays([piece.column(f.name) for f in kept] + spelt
                                             + [pa.array(c, pa.float64()) for c in alike], names=names)

    return df.mapInArrow(run, T.StructType(kept + new))
