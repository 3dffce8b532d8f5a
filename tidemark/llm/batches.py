"""Columns computed from batches of texts inside Spark's Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Bytes of text that are worked on at once; a longer text is worked on alone.
PIECE_BYTES = 2 << 20


def pieces(batches: Iterable[pa.RecordBatch], text: str, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold at most ``most`` bytes (or list elements) of ``text``, or one row."""
    for batch in batches:
        column = batch.column(text)
        lengths = pc.list_value_length(column) if pa.types.is_list(column.type) else pc.binary_length(column)
        sizes = pc.fill_null(lengths, 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(at, to - at)
            at = to


def add_columns(df: DataFrame, text: str, compute: Callable[[pa.Array], list[pa.Array]],
                fields: list[T.StructField], drop: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with the columns ``fields``, which ``compute`` makes from the column ``text``.

    Nulls reach ``compute`` as nulls. A column of ``df`` that has the name of a
    new one (in either case) is replaced. ``drop`` names columns to leave out.
    """
    gone = {f.name.lower() for f in fields} | {c.lower() for c in drop}
    kept = [f for f in df.schema.fields if f.name.lower() not in gone]
    names = [f.name for f in kept] + [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text):
            new = compute(piece.column(text))
            yield pa.RecordBatch.from_arrays([piece.column(f.name) for f in kept] + new, names=names)

    return df.mapInArrow(run, T.StructType(kept + fields))
