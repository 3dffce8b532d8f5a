"""Hard negatives: for an anchor and a row like it, rows of other labels that score nearly as high.

Anchors are clustered. A row's inner product with any anchor of a cluster is
at most its length, times the anchor's, times the cosine of its angle to the
cluster's centre less the cluster's widest angle. Rows are sorted by this bound
once for each cluster, and every anchor of the cluster walks down the same list
until the bound shows that nothing further on can count.

Anchors and rows meet in cells: each cell has a bounded share of the anchors
and reads its share of all rows in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.stage import stored

#: Most anchors that a cell holds, rows sorted at once, and rows that a walk takes in its first step.
CELL_ANCHORS, BLOCK_ROWS, FIRST_STEP = 32_768, 16_384, 256
#: Components must be smaller, so that inner products of up to 8,192 components are exact in doubles.
TOO_LARGE = 1 << 20
#: Room for rounding in angles, as a share of the product of both lengths.
SLACK = 1e-6
NONE, NO_ID = -(1 << 62), (1 << 63) - 1
PAIRS = "array<struct<id: long, score: long>>"


class _Best:
    """The highest scores of many slots with the ids they belong to; of equal scores the smaller ids."""

    def __init__(self, slots: int, size: int):
        self.scores, self.ids = np.full((slots, size), NONE), np.full((slots, size), NO_ID)

    def add(self, slots: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        size, old = self.scores.shape[1], np.unique(slots)
        slots = np.concatenate([slots, np.repeat(old, size)])
        scores = np.concatenate([scores, self.scores[old].ravel()])
        ids = np.concatenate([ids, self.ids[old].ravel()])
        order = np.lexsort((ids, -scores, slots))
        firsts = np.searchsorted(slots[order], old)
        best = order[firsts[:, None] + np.arange(size)]
        self.scores[old], self.ids[old] = scores[best], ids[best]


class _Vectors:
    """Rows with vectors of one length."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, values: np.ndarray):
        self.ids, self.labels, self.values = ids, labels, values
        self.norms = np.linalg.norm(values, axis=1)
        self.units = values / np.where(self.norms, self.norms, 1)[:, None]


class _Positives:
    """Looks for the best rows of the anchor's own label."""

    def __init__(self, anchors: _Vectors, positives: list[list[dict]], size: int, band: tuple[int, int]):
        self.anchors, self.best = anchors, _Best(len(anchors.ids), size)

    def least(self, members: np.ndarray) -> np.ndarray:
        """The lowest score that still counts for each anchor."""
        return self.best.scores[members, -1]

    def take(self, members: np.ndarray, scores: np.ndarray, rows: _Vectors, at: np.ndarray) -> None:
        own = self.anchors
        fits = (rows.labels[at] == own.labels[members, None]) & (rows.ids[at] != own.ids[members, None])
        who, which = np.nonzero(fits & (scores >= self.least(members)[:, None]))
        self.best.add(members[who], scores[who, which], rows.ids[at][which])

    def found(self) -> Iterator[tuple[np.ndarray, ...]]:
        who, place = np.nonzero(self.best.scores != NONE)
        none = np.zeros(len(who), np.int64)
        yield self.anchors.ids[who], none, none, self.best.ids[who, place], self.best.scores[who, place]


class _Negatives:
    """Looks for the best rows of other labels inside the band below each positive's score."""

    def __init__(self, anchors: _Vectors, positives: list[list[dict]], size: int, band: tuple[int, int]):
        most = max(map(len, positives), default=0)
        self.anchors = anchors
        self.ids, self.scores = np.zeros((2, most, len(anchors.ids)), np.int64)
        self.low, self.high = np.full((most, len(anchors.ids)), NO_ID), np.full((most, len(anchors.ids)), NONE)
        for i, pairs in enumerate(positives):
            for j, pair in enumerate(pairs):
                self.ids[j, i], self.scores[j, i] = pair["id"], pair["score"]
                low, high = -(-band[0] * pair["score"] // 100), band[1] * pair["score"] // 100
                if low <= high:
                    self.low[j, i], self.high[j, i] = low, high
        self.best = [_Best(len(anchors.ids), size) for _ in range(most)]

    def _least(self, j: int, members: np.ndarray) -> np.ndarray:
        return np.maximum(self.low[j, members], self.best[j].scores[members, -1])

    def least(self, members: np.ndarray) -> np.ndarray:
        return np.min([self._least(j, members) for j in range(len(self.best))], axis=0, initial=NO_ID)

    def take(self, members: np.ndarray, scores: np.ndarray, rows: _Vectors, at: np.ndarray) -> None:
        other = rows.labels[at] != self.anchors.labels[members, None]
        for j, best in enumerate(self.best):
            inside = (scores >= self._least(j, members)[:, None]) & (scores <= self.high[j, members, None])
            who, which = np.nonzero(other & inside)
            best.add(members[who], scores[who, which], rows.ids[at][which])

    def found(self) -> Iterator[tuple[np.ndarray, ...]]:
        for j, best in enumerate(self.best):
            who, place = np.nonzero(best.scores != NONE)
            yield self.anchors.ids[who], self.ids[j, who], self.scores[j, who], best.ids[who, place], best.scores[who, place]


def clusters(vectors: _Vectors) -> list[np.ndarray]:
    """Members of each cluster: those whose direction is nearest to one of evenly chosen anchors."""
    count = max(1, int(len(vectors.ids) ** 0.5))
    seeds = vectors.units[np.linspace(0, len(vectors.ids) - 1, count).astype(int)]
    nearest = np.concatenate([np.argmax(part @ seeds.T, axis=1) for part in np.array_split(vectors.units, count)])
    return [members for c in range(count) if len(members := np.flatnonzero(nearest == c))]


def walk(wanted: _Positives | _Negatives, members: np.ndarray, rows: _Vectors) -> int:
    """Let the anchors of a cluster go down the list of ``rows`` sorted for it; how many products that took."""
    anchors, done = wanted.anchors, 0
    centre = anchors.units[members].sum(axis=0)
    centre = centre / (np.linalg.norm(centre) or 1)
    widest = np.arccos(np.clip(anchors.units[members] @ centre, -1, 1)).max()
    apart = np.arccos(np.clip(rows.units @ centre, -1, 1)) - widest
    bounds = rows.norms * (np.cos(np.maximum(apart, 0)) + SLACK)
    order = np.argsort(-bounds)
    at, step = 0, FIRST_STEP
    while at < len(order):
        members = members[bounds[order[at]] * anchors.norms[members] >= wanted.least(members)]
        if not len(members):
            break
        part = order[at:at + step]
        scores = np.rint(anchors.values[members] @ rows.values[part].T).astype(np.int64)
        wanted.take(members, scores, rows, part)
        done += scores.size
        at, step = at + step, 2 * step
    return done


def _by_length(batch: pa.Table) -> Iterator[tuple[int, pa.Table, _Vectors]]:
    lengths = np.array(batch["vector"].combine_chunks().value_lengths(), np.int64)
    for length in np.unique(lengths).tolist():
        part = batch.filter(pa.array(lengths == length))
        values = part["vector"].combine_chunks().flatten().to_numpy().reshape(part.num_rows, length)
        yield length, part, _Vectors(part["id"].to_numpy(), part["label"].to_numpy(), values)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The anchors, which come first, as one table, then all rows in blocks."""
    anchors, block, rows, begun = [], [], 0, False
    for batch in batches:
        table = pa.Table.from_batches([batch])
        anchors.append(table.filter(pa.compute.invert(table["candidate"])))
        table = table.filter(table["candidate"])
        if table.num_rows and not begun:
            begun = True
            yield pa.concat_tables(anchors)
        block.append(table)
        rows += table.num_rows
        if rows >= BLOCK_ROWS:
            yield pa.concat_tables(block)
            block, rows = [], 0
    if begun and rows:
        yield pa.concat_tables(block)


def _search(cells: DataFrame, kind: type, size: int, band: tuple[int, int]) -> DataFrame:
    names = ["anchor_id", "positive_id", "positive_score", "id", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = _blocks(batches)
        searches = {length: (kind(anchors, table["positives"].to_pylist(), size, band), clusters(anchors))
                    for table in [next(blocks, None)] if table is not None for length, table, anchors in _by_length(table)}
        for block in blocks:
            for length, _, rows in _by_length(block):
                wanted, groups = searches.get(length, (None, []))
                for members in groups:
                    walk(wanted, members, rows)
        for wanted, _ in searches.values():
            for columns in wanted.found():
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=names)

    return cells.mapInArrow(run, ", ".join(f"{n} long" for n in names))


def _cells(anchors: DataFrame, rows: DataFrame, shares: int) -> DataFrame:
    """Every share of the anchors with every share of the rows, anchors first."""
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    share, part = F.pmod(F.xxhash64("id"), F.lit(shares)), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(parts))
    cell = lambda s, p: (s * parts + p).cast("int").alias("cell")
    held = anchors.withColumn("p", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).select(
        cell(share, F.col("p")), F.lit(False).alias("candidate"), "id", "label", "vector", "positives")
    read = rows.withColumn("s", F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))).select(
        cell(F.col("s"), part), F.lit(True).alias("candidate"), "id", "label", "vector", F.lit(None).cast(PAIRS).alias("positives"))
    return held.unionAll(read).repartitionById(shares * parts, "cell").sortWithinPartitions("candidate").drop("cell")


def _first(found: DataFrame, keys: list[str], size: int) -> DataFrame:
    best = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= size)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, *, id: str = "vec_id", vector: str = "embedding",
                        label: str = "label", scale: int = 256, positives: int = 5, negatives: int = 3,
                        band: tuple[int, int] = (50, 95)) -> DataFrame:
    """The best ``negatives`` of each anchor and each of its ``positives``.

    Components are multiplied by ``scale`` and rounded down; a score is the
    inner product of two such vectors. Positives are the highest-scoring other
    rows of the anchor's label, negatives the highest-scoring rows of other
    labels from ``band[0]`` to ``band[1]`` per cent of the positive's score.
    Equal scores go by the smaller id. Pairs without negatives have no row.

    Rows take no part if id, label or vector is null, or a component is null,
    not finite, or ``TOO_LARGE`` after scaling. Vectors of different lengths are
    not compared. Ids should be unique; other columns are ignored.
    """
    value = lambda x: F.floor(x.cast("double") * scale).cast("double")
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < TOO_LARGE)
    usable = F.col(id).isNotNull() & F.col(label).isNotNull() & F.forall(vector, lambda x: F.coalesce(fine(x), F.lit(False)))
    columns = [F.col(id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.transform(vector, value).alias("vector")]
    taking_part = rows.where(usable).select(*columns)
    anchors = stored(rows.where(usable & is_anchor).select(*columns), "anchors")
    shares = -(-anchors.count() // CELL_ANCHORS) or 1
    alike = _search(_cells(anchors.withColumn("positives", F.lit(None).cast(PAIRS)), taking_part, shares), _Positives, positives, band)
    chosen = _first(alike, ["anchor_id"], positives).groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("id", "score")).alias("positives"))
    with_positives = stored(anchors.join(chosen, "id"), "anchors-and-positives")
    found = _search(_cells(with_positives, taking_part, shares), _Negatives, negatives, band)
    return _first(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
