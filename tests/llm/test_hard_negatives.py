import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import hard_negatives
from tidemark.llm.hard_negatives import _Positives, _Vectors, clusters, mine_hard_negatives, walk

COLUMNS = ("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def expected(rows, every, positives=5, negatives=3):
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows
             if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a in (i for i in whole if i % every == 0):
        label, vector = whole[a]
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, own) for i, (own, v) in whole.items() if len(v) == len(vector))
        alike = [(i, -s) for s, i, own in scored if own == label and i != a][:positives]
        for p, high in alike:
            fit = [(i, -s) for s, i, own in scored if own != label and 50 * high <= -100 * s <= 95 * high][:negatives]
            out |= {(a, p, rank, i, high, s) for rank, (i, s) in enumerate(fit, 1)}
    return out


def vectors(seed, n, size=6):
    """Made-up vectors around a few directions, with copies, other lengths, and values that are no numbers."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(size)] for _ in range(5)]
    rows = [(i, [c + rng.gauss(0, 0.5) for c in rng.choice(centres)], rng.randrange(4)) for i in range(n)]
    rows += [(n + i, rows[0][1], i % 3) for i in range(40)]
    odd = [None, [], [0.0] * size, [math.nan] * size, [math.inf] + [0.0] * (size - 1), [None] * size, [1.0, 2.0], [3.0, 1.0], [1.0, 1.0]]
    return rows + [(1000 * n + i * 10, v, 1) for i, v in enumerate(odd)] + [(1001 * n, rows[1][1], None), (None, rows[1][1], 1)]


SCHEMA = "vec_id long, embedding array<double>, label int"


@pytest.mark.parametrize("cell_anchors, block_rows, first_step", [(32_768, 16_384, 256), (7, 50, 4)])
def test_equals_a_comparison_of_all_rows(spark, monkeypatch, cell_anchors, block_rows, first_step):
    monkeypatch.setattr(hard_negatives, "CELL_ANCHORS", cell_anchors)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hard_negatives, "FIRST_STEP", first_step)
    rows = vectors(3, 400)
    df = spark.createDataFrame(rows, SCHEMA).select("*", F.lit("x").alias("id"), F.lit(0).alias("score"))
    found = [tuple(r[c] for c in COLUMNS) for r in mine_hard_negatives(df, F.col("vec_id") % 10 == 0).collect()]
    assert len(found) == len(set(found)) > 100
    assert set(found) == expected(rows, 10)


def test_no_rows_and_no_anchors(spark):
    df = spark.createDataFrame(vectors(4, 20), SCHEMA)
    assert mine_hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert mine_hard_negatives(df, F.lit(False)).count() == 0


def test_walks_end_early():
    rng = np.random.default_rng(1)
    values = np.floor(256 * np.concatenate([rng.normal(c, 0.05, (500, 8)) for c in np.eye(8)]))
    rows = _Vectors(np.arange(4000), np.arange(4000) // 500, values)
    anchors = _Vectors(rows.ids[::50], rows.labels[::50], values[::50])
    wanted = _Positives(anchors, [], 5, (50, 95))
    assert sum(walk(wanted, members, rows) for members in clusters(anchors)) < 0.5 * 80 * 4000
