"""Documents that share most of their word runs, found by MinHash and checked exactly.

Each text is the set of its runs of five words. Texts with equal sets are one
class. Classes that agree in a band of MinHash values meet in a bucket. There
two of them are compared value by value, and given up as soon as it is too
improbable that their sets are alike enough; the sets of the rest are compared
in full. A pair counts in the first band that it shares and nowhere else.
Buckets of any size are split into pairs of blocks that fit a task, which
return sums for each class and never the pairs themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.batches import add_columns, pieces
from tidemark.llm.components import connected_groups
from tidemark.llm.stage import stored
from tidemark.llm.words import SpanHashes, find_words, mix, shingles

#: Classes of a bucket that are compared with each other at once.
BLOCK = 512
#: Pairs that are compared at once.
PAIRS = 1 << 18
#: Bytes of sets or signatures that are gathered before they are compared.
SET_BYTES = 8 << 20
#: MinHash values that are compared before each decision to go on.
STEP = 32


@dataclass(frozen=True)
class Similarity:
    """What counts as alike, and how surely it is found.

    A pair of exactly the least similarity shares no band with probability
    ``(1 - least ** band) ** bands``, 3 in a million by default. A pair is given
    up when the probability that it reaches ``least`` falls below ``doubt``.
    """

    least: float = 0.8
    words: int = 5
    bands: int = 32
    band: int = 5
    doubt: float = 1e-6

    def fewest_matches(self) -> list[tuple[int, int]]:
        """After how many values, how many must agree for a pair to stay.

        Similarities are taken to be equally likely at first. After m matches
        in n values the similarity then has a Beta(m + 1, n - m + 1)
        distribution, and the probability that it exceeds x is that of at most m
        successes in n + 1 trials of probability x.
        """
        out = []
        for n in range(STEP, self.bands * self.band + 1, STEP):
            terms = [math.comb(n + 1, k) * self.least**k * (1 - self.least) ** (n + 1 - k) for k in range(n + 1)]
            out.append((n, int(np.searchsorted(np.cumsum(terms), self.doubt))))
        return out


def _sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of words of each text, ascending, and where each text's begin (with the end of all)."""
    found = find_words(texts)
    runs, row = shingles(found.hashes(), found.row, words)
    order = np.lexsort((runs, row))
    runs, row = runs[order], row[order]
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:] != runs[:-1]) | (row[1:] != row[:-1])
    runs, row = runs[new], row[new]
    return runs, np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(texts)))])


def _signatures(runs: np.ndarray, ends: np.ndarray, values: int) -> np.ndarray:
    """The lowest 16 bits of the MinHash values of each set that isn't empty."""
    full = np.flatnonzero(np.diff(ends))
    out = np.zeros((len(full), values), dtype=np.uint16)
    high = (runs >> np.uint64(32)).astype(np.uint32)
    factors = mix(np.arange(1, values + 1, dtype=np.uint64))
    for k, factor in enumerate(factors if len(full) else []):
        mixed = (high ^ np.uint32(factor & np.uint64(0xFFFFFFFF))) * np.uint32((factor >> np.uint64(32)) | np.uint64(1))
        mixed ^= mixed >> np.uint32(15)
        mixed *= np.uint32(0x2C1B3C6D)
        least = np.minimum.reduceat(mixed, ends[full])
        out[:, k] = (least * np.uint32(0x297A2D39)) >> np.uint32(16)
    return out


def _set_keys(runs: np.ndarray, ends: np.ndarray) -> pa.Array:
    """128 bits that equal sets share; null for empty sets."""
    sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(runs + np.uint64(salt)), dtype=np.uint64)]) for salt in (1, 2)]
    keys = np.stack([s[ends[1:]] - s[ends[:-1]] for s in sums], axis=1).tobytes()
    return pa.array([keys[16 * i : 16 * i + 16] if full else None for i, full in enumerate(np.diff(ends) > 0)], pa.binary())


def _describe(texts: pa.Array, like: Similarity) -> list[pa.Array]:
    runs, ends = _sets(texts, like.words)
    signatures = iter(_signatures(runs, ends, like.bands * like.band))
    described = [next(signatures).tobytes() if full else None for full in np.diff(ends) > 0]
    return [_set_keys(runs, ends), pa.array(described, pa.binary())]


def _describe_fully(texts: pa.Array, like: Similarity) -> list[pa.Array]:
    runs, ends = _sets(texts, like.words)
    return [_set_keys(runs, ends), pa.array([runs[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())]


def _band_hashes(signatures: np.ndarray, like: Similarity) -> np.ndarray:
    """A hash of each band of each row of MinHash values."""
    values = signatures.reshape(-1).astype(np.uint64)
    starts = np.arange(0, len(values), like.band)
    bands = np.tile(np.arange(like.bands, dtype=np.uint64), len(signatures))
    return mix(SpanHashes(values).of(starts, starts + like.band) + bands).reshape(-1, like.bands)


def _band_keys(signatures: pa.Array, like: Similarity) -> list[pa.Array]:
    keys = _band_hashes(_rows(signatures), like)
    ends = pa.array(np.arange(len(keys) + 1) * like.bands, pa.int32())
    return [pa.ListArray.from_arrays(ends, pa.array(keys.view(np.int64).reshape(-1)))]


def _rows(signatures: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint16).reshape(len(signatures), -1)


def _partners(group: np.ndarray, side: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the range of rows that it is to be compared with.

    Rows come by group and side. Inside a block each meets those after it;
    of two blocks each row of the first meets all of the second.
    """
    n = len(group)
    last = np.searchsorted(group, group, side="right")
    change = np.flatnonzero(np.concatenate([[True], (group[1:] != group[:-1]) | (side[1:] != side[:-1])]))
    next_side = np.append(change, n)[np.searchsorted(change, np.arange(n), side="right")]
    return np.where(side == other, np.arange(n) + 1, next_side), np.where(side <= other, last, 0)


def _pairs(starts: np.ndarray, stops: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pairs of each row with those in its range, about ``PAIRS`` at a time."""
    lengths = np.maximum(stops - starts, 0)
    upto, at = np.cumsum(lengths), 0
    while at < len(lengths):
        to = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + PAIRS, side="right")))
        own = lengths[at:to]
        yield (np.repeat(np.arange(at, to), own),
               np.repeat(starts[at:to] - np.cumsum(own) + own, own) + np.arange(own.sum()))
        at = to


def _hopeful(a: np.ndarray, b: np.ndarray, signatures: np.ndarray, bands: np.ndarray, band: np.ndarray,
             like: Similarity) -> tuple[np.ndarray, np.ndarray]:
    """The pairs that share no earlier band than the one they met in and may be alike enough."""
    for earlier in range(int(band.max(initial=0))):
        new = (bands[a, earlier] != bands[b, earlier]) | (band[a] <= earlier)
        a, b = a[new], b[new]
    matches = np.zeros(len(a), dtype=np.int64)
    for n, fewest in like.fewest_matches():
        matches += (signatures[a, n - STEP : n] == signatures[b, n - STEP : n]).sum(axis=1)
        stay = matches >= fewest
        a, b, matches = a[stay], b[stay], matches[stay]
    return a, b


def _alike(sets: list[np.ndarray], a: np.ndarray, b: np.ndarray, least: float) -> np.ndarray:
    """Whether the sets of each pair have at least that part of their union in common."""
    out = np.zeros(len(a), dtype=bool)
    if not len(a):
        return out
    sizes = np.array([len(x) for x in sets])
    used = np.unique(b)
    values, of = np.concatenate([sets[i] for i in used]), np.repeat(used, sizes[used])
    by = np.argsort(values, kind="stable")
    values, of = values[by], of[by]
    order = np.argsort(a, kind="stable")
    for pairs in np.split(order, np.flatnonzero(np.diff(a[order])) + 1):
        own = sets[a[pairs[0]]]
        low = np.searchsorted(values, own, side="left")
        lengths = np.searchsorted(values, own, side="right") - low
        places = np.repeat(low - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        common = np.bincount(of[places], minlength=len(sets))[b[pairs]]
        out[pairs] = common >= least * (len(own) + sizes[b[pairs]] - common)
    return out


def _least_connected(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label``, the least known node that each is connected with, after more links."""
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        np.minimum.at(new, label[a], new[a])
        np.minimum.at(new, label[b], new[b])
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def _compare(rows: pa.Table, like: Similarity) -> list[pa.RecordBatch]:
    """The classes that have a partner in their bucket, by how many documents, and a link of each to its group."""
    column = lambda name: rows.column(name).to_numpy()
    signatures, band, copies, n = _rows(rows.column("signature")), column("band"), column("copies"), len(rows)
    bands = _band_hashes(signatures, like)
    sets = [np.frombuffer(r, np.uint64) for r in rows.column("runs").to_pylist()] if "runs" in rows.column_names else None
    links, label = np.zeros(n), np.arange(n)
    for a, b in _pairs(*_partners(_group_numbers(rows), column("side"), column("other"))):
        a, b = _hopeful(a, b, signatures, bands, band, like)
        if sets:
            real = _alike(sets, a, b, like.least)
            a, b = a[real], b[real]
        links += np.bincount(a, weights=copies[b], minlength=n) + np.bincount(b, weights=copies[a], minlength=n)
        label = _least_connected(label, a, b)
    linked = np.flatnonzero(links)
    found = {"bucket": rows.column("bucket").take(linked), "band": rows.column("band").take(linked),
             "set_key": rows.column("set_key").take(linked), "links": pa.array(links[linked].astype(np.int64)),
             "tied_to": rows.column("set_key").take(label[linked])}
    return pa.table(found).combine_chunks().to_batches()


_FOUND = "bucket long, band int, set_key binary, links long, tied_to binary"


def _group_numbers(rows: pa.Table) -> np.ndarray:
    keys = [rows.column(k).to_numpy() for k in ("bucket", "left_block", "right_block")]
    change = np.zeros(len(rows), dtype=np.int64)
    for key in keys:
        change[1:] |= key[1:] != key[:-1]
    return np.cumsum(change)


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The same rows in tables that end where a group ends."""
    kept = None
    for batch in batches:
        rows = pa.Table.from_batches([batch]) if kept is None else pa.concat_tables([kept, pa.Table.from_batches([batch])])
        rows = rows.combine_chunks()
        groups = _group_numbers(rows)
        cut = int(np.searchsorted(groups, groups[-1])) if len(groups) else 0
        if cut:
            yield rows.slice(0, cut)
        kept = rows.slice(cut)
    if kept is not None and len(kept):
        yield kept


def _in_block_pairs(members: DataFrame, like: Similarity) -> DataFrame:
    """Compare the members of each bucket, block by block."""
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1").withColumnRenamed("bucket", "of")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    parts = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group = ["bucket", "left_block", "right_block"]
    dealt = (members.join(sizes, F.col("bucket") == F.col("of"))
             .withColumn("side", F.pmod(F.xxhash64("set_key", "bucket"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .withColumn("left_block", F.least("side", "other")).withColumn("right_block", F.greatest("side", "other"))
             .drop("of", "size").repartition(parts, *group).sortWithinPartitions(*group, "side"))
    heavy = "runs" if "runs" in members.columns else "signature"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_groups(pieces(batches, heavy, SET_BYTES)):
            yield from _compare(rows, like)

    return dealt.mapInArrow(run, _FOUND)


def _grouped(df: DataFrame, text: str, like: Similarity) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text), ``group``, ``class_id`` and ``n_links`` for every row of ``df``."""
    fields = [T.StructField("set_key", T.BinaryType()), T.StructField("signature", T.BinaryType())]
    keyed = df.select("doc_id", F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    described = stored(add_columns(keyed, "text", lambda t: _describe(t, like), fields,
                                   drop=("text",)), "described")
    classes = (described.where(F.col("set_key").isNotNull()).groupBy("set_key")
               .agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"), F.first("signature").alias("signature")))
    classes = stored(classes, "classes")
    banded = add_columns(classes.select("set_key", "signature"), "signature", lambda s: _band_keys(s, like),
                         [T.StructField("keys", T.ArrayType(T.LongType()))], drop=("signature",))
    buckets = banded.select("set_key", F.posexplode("keys").alias("band", "bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1").select("bucket")
    crowded = buckets.join(shared, "bucket", "left_semi")
    members = crowded.join(classes.select("set_key", "copies", "signature"), "set_key")
    hopeful = stored(_in_block_pairs(members, like).select("bucket", "band", "set_key").distinct(), "candidates")

    # The least doc_id of a class may also belong to a row of another text; the set's key tells them apart.
    wanted = hopeful.select("set_key").distinct().join(classes.select("set_key", "first_id"), "set_key")
    texts = df.select("doc_id", F.col(text).alias("text")).join(
        wanted.withColumnRenamed("set_key", "wanted"), F.col("doc_id").eqNullSafe(F.col("first_id")))
    fields = [T.StructField("set_key", T.BinaryType()), T.StructField("runs", T.BinaryType())]
    sets = (add_columns(texts.select("wanted", "text"), "text", lambda t: _describe_fully(t, like), fields, drop=("text",))
            .where(F.col("wanted") == F.col("set_key")).dropDuplicates(["set_key"]).select("set_key", "runs"))
    full = (hopeful.select("bucket", "band", "set_key")
            .join(classes.select("set_key", "copies", "signature"), "set_key").join(sets, "set_key"))
    links = stored(_in_block_pairs(full, like), "similar")

    groups = connected_groups(links.select(F.col("set_key").alias("a"), F.col("tied_to").alias("b")))
    firsts_of = groups.join(classes.select(F.col("set_key").alias("node"), "first_id"), "node")
    least = firsts_of.groupBy("group").agg(F.min("first_id").alias("least_id"))
    counts = links.groupBy(F.col("set_key").alias("node")).agg(F.sum("links").alias("links"))
    known = (classes.select(F.col("set_key").alias("key"), "copies", "first_id")
             .join(groups.join(least, "group").join(counts, "node"), F.col("key") == F.col("node"), "left")
             .select("key", F.coalesce("group", "key").alias("group"), F.coalesce("least_id", "first_id").alias("class_id"),
                     (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    return (described.join(known, F.col("set_key") == F.col("key"), "left")
            .select("doc_id", "text_key", "group", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def similar_documents(df: DataFrame, text: str = "text", like: Similarity = Similarity()) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` for every row of ``df``.

    ``class_id`` is the least ``doc_id`` of the documents that are connected by
    links, ``n_links`` the number of other rows that share at least ``like.least``
    of their word runs with this one. A text of fewer words than a run is one
    run. Null and blank texts are linked to nothing; their ``class_id`` is their
    own ``doc_id``.
    """
    return _grouped(df, text, like).select("doc_id", "class_id", "n_links")


def keep_one_of_each(df: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """The rows of ``df`` (``doc_id``, ``text`` and others) without all but one of each group of similar documents.

    The one with the least ``doc_id`` stays, of several the one with the least
    hash of its text. Documents without words are in no group and stay.
    """
    grouped = _grouped(df, "text", like)
    linked = F.col("n_links") > 0
    firsts = grouped.where(linked).groupBy("group").agg(F.min(F.struct("doc_id", "text_key")).alias("first")).select("first.*")
    chosen = (grouped.where(~linked).select("doc_id", "text_key").distinct().withColumn("single", F.lit(False))
              .unionByName(firsts.withColumn("single", F.lit(True)))
              .select(F.col("doc_id").alias("of"), F.col("text_key").alias("of_text"), "single"))
    rows = df.select(F.struct(*df.columns).alias("row"), "doc_id", F.xxhash64("text").alias("text_key"))
    joined = rows.join(chosen, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_key") == F.col("of_text")))
    repeats = joined.where("single").dropDuplicates(["doc_id", "text_key"])
    return joined.where("NOT single").select("row.*").unionByName(repeats.select("row.*"))


def similar_document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to, and how many documents it is linked with."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
