"""The best documents for each of many queries, found in tries of document terms.

Of each document only the terms that some query holds are kept, the most
frequent first, so that documents with the same frequent terms share a path of
a trie. Each node knows how often each term occurs at most in a document below
it, and the least length factor there. A document's score grows with the former
and falls with the latter, so both bound every score below the node. For each
query the trie is searched depth first, best child first, leaving out branches
whose bound is under the query's lowest result so far.

Each task builds tries over blocks of its own documents and passes on its best
results for each query.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.batches import add_columns
from tidemark.llm.stage import stored
from tidemark.llm.words import SpanHashes, text_bytes

#: Characters of terms besides all those beyond ASCII.
ASCII_TERM = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
#: Bytes of query text answered in one pass over the documents; a longer query has a pass of its own.
PASS_BYTES = 2 << 20
#: Entries of the table of term counts that a block of documents may have, and documents that a leaf of the trie holds.
TABLE_ENTRIES, LEAF = 8 << 20, 32
_IN_TERM = np.arange(256) >= 0x80
_IN_TERM[list(ASCII_TERM)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
COUNTED = [T.StructField("length", T.LongType()), T.StructField("terms", T.ArrayType(T.IntegerType())),
           T.StructField("counts", T.ArrayType(T.IntegerType()))]


def find_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each term of all texts, and the index of its text. Only A to Z are lower-cased."""
    data, offsets = text_bytes(texts)
    data = _LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = _IN_TERM[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return SpanHashes(data).of(starts, ends), np.searchsorted(offsets, starts, side="right") - 1


def _count_terms(texts: pa.Array, known: np.ndarray) -> list[pa.Array]:
    """Each text's number of terms, and how often it has each of the ``known`` ones, which are sorted hashes."""
    hashes, row = find_terms(texts)
    lengths = np.bincount(row, minlength=len(texts))
    place = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
    real = known[place] == hashes if len(known) else np.zeros(len(hashes), bool)
    pairs, counts = np.unique(row[real] * max(len(known), 1) + place[real], return_counts=True)
    ends = pa.array(np.searchsorted(pairs, np.arange(len(texts) + 1) * max(len(known), 1)), pa.int32())
    return [pa.array(lengths, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(pairs % max(len(known), 1), pa.int32())),
            pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32()))]


@dataclass
class Query:
    item: int | None
    terms: np.ndarray
    weights: np.ndarray


def scores(weights: np.ndarray, counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Scores of documents (columns) by the counts of a query's terms (rows) and the documents' length factors."""
    counts = counts.astype(np.int64)
    return (weights[:, None] * (1_000_000_000 * counts // (1000 * counts + 8 * factors))).sum(axis=0)


class Trie:
    """Documents of a block in the order of their terms, and the nodes above them.

    A node is a run of documents that share the terms of its path. Those that
    have no further term, or fit a leaf together, are a leaf.
    """

    def __init__(self, ids: np.ndarray, factors: np.ndarray, vectors: list[np.ndarray], counts: list[np.ndarray], known: int):
        order = sorted(range(len(ids)), key=lambda i: vectors[i].tobytes())
        vectors = [vectors[i] for i in order]
        self.ids, self.factors = ids[order], factors[order]
        self.table = np.zeros((known, len(ids)), np.int32)
        self.table[np.concatenate(vectors), np.repeat(np.arange(len(ids)), list(map(len, vectors)))] = np.concatenate([counts[i] for i in order])
        self.starts, self.stops, self.children = [0], [len(ids)], []
        self._grow(vectors)
        self.least = np.array([self.factors[a:b].min() for a, b in zip(self.starts, self.stops)])
        self.most = np.zeros((known, len(self.starts)), np.int32)
        for node in reversed(range(len(self.starts))):
            below = self.children[node]
            self.most[:, node] = (self.most[:, below] if len(below) else self.table[:, self.starts[node]:self.stops[node]]).max(axis=1)

    def _grow(self, vectors: list[np.ndarray]) -> None:
        """Split each node by the next term; terms that all its documents share lengthen its path instead."""
        depths = [0]
        for node, depth in enumerate(depths):
            start, stop = self.starts[node], self.stops[node]
            firsts = [start]
            while stop - start > LEAF and len(firsts) == 1 and len(vectors[stop - 1]) > depth:
                steps = np.array([v[depth] if len(v) > depth else -1 for v in vectors[start:stop]])
                firsts = (start + np.flatnonzero(np.diff(steps, prepend=-2))).tolist()
                depth += 1
            if len(firsts) == 1:
                firsts = []
            self.children.append(np.arange(len(self.starts), len(self.starts) + len(firsts)))
            self.starts += firsts
            self.stops += [*firsts[1:], stop] if firsts else []
            depths += [depth] * len(firsts)

    def search(self, query: Query, best: list[tuple[int, int]], size: int) -> list[tuple[int, int]]:
        """``best`` with the results of this trie: pairs of negative score and id, the ``size`` lowest, sorted."""
        stack = [(np.iinfo(np.int64).max, 0)]
        while stack:
            bound, node = stack.pop()
            least = -best[-1][0] if len(best) == size else 1
            if bound < least:
                continue
            if len(below := self.children[node]):
                bounds = scores(query.weights, self.most[query.terms[:, None], below], self.least[below])
                stack += [(bounds[i], below[i]) for i in np.argsort(bounds) if bounds[i] >= least]
                continue
            run = slice(self.starts[node], self.stops[node])
            found = scores(query.weights, self.table[query.terms, run], self.factors[run])
            fits = np.flatnonzero(found >= least)
            if len(fits):
                best = sorted([*best, *zip((-found[fits]).tolist(), self.ids[run][fits].tolist())])[:size]
        return best


def _tries(batches: Iterator[pa.RecordBatch], place: np.ndarray) -> Iterator[Trie]:
    """Tries over blocks of documents. ``place`` has each term's place by frequency."""
    rows = max(TABLE_ENTRIES // len(place), LEAF)
    held: list[tuple] = []
    for batch in batches:
        ids, factors = batch["id"].to_numpy().tolist(), batch["factor"].to_numpy().tolist()
        terms, counts = (batch[name].to_numpy(zero_copy_only=False) for name in ("terms", "counts"))
        for row in zip(ids, factors, terms, counts):
            order = np.argsort(place[row[2]])
            held.append((*row[:2], place[row[2]][order], row[3][order]))
            if len(held) == rows:
                yield _trie(held, len(place))
                held = []
    if held:
        yield _trie(held, len(place))


def _trie(rows: list[tuple], known: int) -> Trie:
    ids, factors, vectors, counts = zip(*rows)
    return Trie(np.array(ids), np.array(factors), list(vectors), list(counts), known)


def _passes(queries: DataFrame) -> Iterator[list[tuple]]:
    """The queries in lists of limited length."""
    held, size = [], 0
    for row in queries.toLocalIterator():
        if held and size + len(row["text"]) > PASS_BYTES // 4:
            yield held
            held, size = [], 0
        held.append((row["id"], row["text"]))
        size += len(row["text"])
    if held:
        yield held


def _one_pass(documents: DataFrame, asked: list[tuple], size: int) -> DataFrame:
    hashes, row = find_terms(pa.array([text for _, text in asked], pa.string()))
    known = np.unique(hashes)
    counted = stored(add_columns(documents, "text", lambda texts: _count_terms(texts, known), COUNTED, drop=("text",)), "term-counts")
    total = counted.where("length > 0").agg(F.count("*").alias("documents"), F.coalesce(F.sum("length"), F.lit(0)).alias("terms")).first()
    holding = np.zeros(len(known), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    place = np.empty(len(known), np.int32)
    place[np.argsort(-holding, kind="stable")] = np.arange(len(known))
    weights = np.floor(1000 * np.log((2 * total["documents"] + 2) / (2 * holding + 1))).astype(np.int64)
    queries = []
    for i, (item, _) in enumerate(asked):
        own = np.searchsorted(known, np.unique(hashes[row == i]))
        queries.append(Query(item, place[own], weights[own]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in queries]
        for trie in _tries(batches, place):
            best = [trie.search(query, found, size) for query, found in zip(queries, best)]
        rows = [(query.item, doc, -score) for query, found in zip(queries, best) for score, doc in found]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ([], [], []))],
                                         names=["item_id", "doc_id", "score"])

    factor = F.expr(f"10 + (90 * length * {total['documents']}L) div {max(total['terms'], 1)}L").alias("factor")
    found = counted.where("id is not null and size(terms) > 0").select("id", factor, "terms", "counts")
    return found.mapInArrow(run, "item_id long, doc_id long, score long")


def rank_documents(documents: DataFrame, queries: DataFrame, *, id: str = "doc_id", text: str = "text",
                   query_id: str = "item_id", query_text: str = "text", size: int = 10) -> DataFrame:
    """The ``size`` highest-scoring documents of each query, equal scores by ascending id.

    A term is a longest run of ASCII letters and digits and of characters beyond
    ASCII. Rare terms weigh more, and further occurrences in a document add less
    the longer it is; documents that score 0 are left out.

    Rows of one query id are one query with the terms of all their texts. Null
    texts have no terms; queries without terms have no result. Documents
    without an id count in the statistics, but are not ranked. Repeated
    documents are ranked each. Queries are answered in passes over all
    documents, each for ``PASS_BYTES`` of their text, so the documents may be
    many more than the queries.
    """
    asked = queries.where(F.col(query_text).isNotNull()).groupBy(F.col(query_id).cast("long").alias("id")).agg(
        F.concat_ws(" ", F.sort_array(F.collect_set(query_text))).alias("text"))
    own = documents.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    found = documents.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for block in _passes(asked):
        found = found.unionAll(_one_pass(own, block, size))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= size).select("item_id", "rank", "doc_id", "score")


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents most like each benchmark item."""
    return rank_documents(*(spark.read.parquet(f"{data_dir}/{table}.parquet") for table in ("documents", "benchmark")))
