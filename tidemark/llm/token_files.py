"""Token ids of a corpus in flat binary files, with compact document boundaries.

A file holds the ids of its documents on end, little-endian, then the document
ids and the documents' end offsets as :class:`SortedNumbers`, then a footer of
fixed size. Files follow each other in the order of document ids; a table of
contents lists those that belong to the corpus, so files left by a task that
was run again are never read.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import pieces
from tidemark.llm.bpe import default_tokenizer, encode
from tidemark.llm.elias_fano import SortedNumbers
from tidemark.session import run_dir

_FOOTER = "<8sBQqQQ"
_MAGIC = b"tokens01"
_CONTENTS = "part int, path string, documents long, tokens long"
#: Ids that are read from a file at once.
READ_IDS = 1 << 20


def _write_part(batches: Iterator[pa.RecordBatch], folder: str, end_id: int, kind: str) -> Iterator[pa.RecordBatch]:
    part = TaskContext.get().partitionId()
    store, root = fs.FileSystem.from_uri(folder)
    path = f"{root}/part-{part:06d}-{uuid.uuid4().hex[:12]}.tokens"
    most, out, keys, sizes, unnamed = np.iinfo(kind).max, None, [], [], 0
    for batch in pieces(batches, "ids", READ_IDS):
        out = out or store.open_output_stream(path)
        lists = batch.column("ids")
        counts = np.diff(lists.offsets.to_numpy())
        ids = np.insert(lists.flatten().to_numpy(), np.cumsum(counts), end_id)
        if ids.min() < 0 or ids.max() > most:
            raise ValueError(f"token ids need more than {np.dtype(kind).itemsize} bytes")
        out.write(ids.astype(kind).tobytes())
        named = batch.column("doc_id").drop_null()
        unnamed += batch.num_rows - len(named)
        keys.append(named.to_numpy())
        sizes.append(counts + 1)
    if out is None:
        return
    named, ends = np.concatenate(keys), np.cumsum(np.concatenate(sizes))
    least = int(named[0]) if len(named) else 0
    tables = [SortedNumbers.of(named - least).to_bytes(), SortedNumbers.of(ends).to_bytes()]
    out.write(b"".join(tables))
    out.write(struct.pack(_FOOTER, _MAGIC, np.dtype(kind).itemsize, unnamed, least, *map(len, tables)))
    out.close()
    yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "documents": len(ends), "tokens": int(ends[-1])}],
                                     schema=pa.schema([("part", pa.int32()), ("path", pa.string()),
                                                       ("documents", pa.int64()), ("tokens", pa.int64())]))


def write_token_files(df: DataFrame, tokenizer: str, folder: str, end_id: int = 0, id_bytes: int = 4) -> None:
    """Encode the ``text`` of every row and write it to ``folder`` in ascending ``doc_id``, nulls first.

    ``end_id`` follows each document; a null or empty text is that id alone.
    ``folder`` is a path or URI that all executors share. Rows that share a
    ``doc_id`` are all kept, in the order of their texts.
    """
    spark = df.sparkSession
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = df.select(F.col("doc_id").cast("long"), "text")
    ordered = rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    kind = f"<u{id_bytes}"
    contents = encode(ordered, tokenizer, drop=("text",)).mapInArrow(
        lambda batches: _write_part(batches, folder, end_id, kind), _CONTENTS)
    contents.write.parquet(f"{folder}/contents")


class TokenFile:
    """One file of the corpus, read by parts."""

    def __init__(self, store: fs.FileSystem, path: str):
        self.file = store.open_input_file(path)
        foot = struct.calcsize(_FOOTER)
        end = self.file.size() - foot
        magic, self.width, self.unnamed, self.least, keys, ends = struct.unpack(_FOOTER, self.file.read_at(foot, end))
        if magic != _MAGIC:
            raise ValueError(f"not a token file: {path}")
        self.keys = SortedNumbers.from_bytes(self.file.read_at(keys, end - ends - keys))
        self.ends = SortedNumbers.from_bytes(self.file.read_at(ends, end - ends))

    def ids(self, start: int, stop: int) -> np.ndarray:
        return np.frombuffer(self.file.read_at((stop - start) * self.width, start * self.width), f"<u{self.width}")

    def document(self, i: int) -> np.ndarray:
        """The ids of the i-th document, its end id included."""
        return self.ids(self.ends[i - 1] if i else 0, self.ends[i])


def _read_part(store: fs.FileSystem, path: str, before: int) -> Iterator[pa.RecordBatch]:
    source = TokenFile(store, path)
    keys = [None] * source.unnamed + (source.keys.all() + source.least).tolist()
    ends = np.concatenate([[0], source.ends.all()])
    at = 0
    while at < len(keys):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + READ_IDS, side="right")) - 1)
        ids = source.ids(int(ends[at]), int(ends[to])).astype("<u4").tobytes()
        places = (4 * (ends[at : to + 1] - ends[at])).tolist()
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys[at:to], pa.int64()), pa.array(before + ends[at:to], pa.int64()),
             pa.array(np.diff(ends[at : to + 1]), pa.int64()),
             pa.array([ids[a:b] for a, b in zip(places, places[1:])], pa.binary())],
            names=["doc_id", "start", "n_tokens", "ids"])
        at = to


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``folder``: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids`` (binary).

    ``ids`` holds little-endian unsigned 32-bit numbers, the end id included.
    """
    contents = spark.read.schema(_CONTENTS).parquet(f"{folder}/contents")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = contents.withColumn("before", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
    parts = (contents.agg(F.max("part")).first()[0] or 0) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                yield from _read_part(store, row["path"], row["before"])

    return placed.repartitionById(parts, "part").mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's ids to token files and read back where each lies, its length and its checksum."""
    folder = run_dir(spark, "token-files")
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    write_token_files(documents, default_tokenizer(), folder, id_bytes=2)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
