import base64
import random

import numpy as np
from pyspark.sql import functions as F
from tidemark.llm.winnowing import GRAM, WINDOW, as_text, chosen, compare_texts, fingerprint, likeness


def test_rightmost_smallest_of_every_window():
    rng = random.Random(5)
    for n in range(0, 60):
        hashes = np.array([rng.randrange(6) for _ in range(n)], dtype=np.uint64)
        for window in (1, 2, 3, 7, 100):
            width = min(window, n)
            spans = [range(i, i + width) for i in range(n - width + 1)] if n else []
            assert chosen(hashes, window).tolist() == sorted({min(s, key=lambda j: (hashes[j], -j)) for s in spans})


def test_shared_passage_is_always_found(spark):
    rng = random.Random(7)
    letters = lambda n: "".join(rng.choice("abcdefgh é") for _ in range(n))
    rows = []
    for i in range(40):
        passage = letters(GRAM + WINDOW - 1)
        rows.append((i, letters(rng.randrange(300)) + passage + letters(50), letters(rng.randrange(300)) + passage))
    df = fingerprint(fingerprint(spark.createDataFrame(rows, "doc_id long, a string, b string"), "a", "fa"), "b", "fb")
    assert df.where(F.size(F.array_intersect("fa.hash", "fb.hash")) == 0).count() == 0


def test_short_texts_are_like_their_edited_copies(spark):
    # Made-up texts, and the same with the last third replaced.
    rng = random.Random(8)
    letters = lambda n: "".join(rng.choice("abcdefgh é") for _ in range(n))
    rows = []
    for n in range(50, 251):
        text = letters(n)
        rows.append((n, text, text[:n - n // 3] + letters(n // 3)))
    df = fingerprint(fingerprint(spark.createDataFrame(rows, "doc_id long, a string, b string"), "a", "fa"), "b", "fb")
    near = [r["near"] for r in df.select(likeness(F.col("fa"), F.col("fb")).alias("near")).collect()]
    assert min(near) > 0 and 0.4 < sum(near) / len(near) < 0.6


def test_odd_rows(odd_documents):
    rows = fingerprint(odd_documents, into="kept").withColumn("near", likeness(F.col("kept"), F.col("kept"))).collect()
    by_text = {}
    for row in rows:
        assert by_text.setdefault(row["text"] or "", row["kept"]) == row["kept"]
        assert bool(row["kept"]) == bool(row["text"]) and row["near"] == 1.0


def test_written_fingerprints_are_short_and_keep_every_entry(spark):
    # A made-up text. Written out, an entry takes eight characters, whatever its position.
    rng = random.Random(9)
    text = "".join(rng.choice("abcdefgh é") for _ in range(20_000))
    df = spark.createDataFrame([(text,), (None,)], "text string")
    kept = fingerprint(df.limit(1)).first()["fingerprint"]
    written, empty = sorted((r["text_fingerprint"] for r in compare_texts(df, "text", ("text",), ()).collect()), key=len, reverse=True)
    assert empty == "" and len(written) == 8 * len(kept)
    entries, at = base64.b64decode(written), -1
    for i, entry in enumerate(kept):
        at += entries[6 * i + 5] + 1
        assert at == entry["position"]
        assert int.from_bytes(entries[6 * i:6 * i + 5], "big") == (entry["hash"] % (1 << 64)) >> 24


def test_compared_texts_are_those_of_the_single_steps(spark, odd_documents):
    pairs = odd_documents.selectExpr("doc_id", "source", "text", "lower(concat(text, ' and more')) AS other")
    rows = compare_texts(pairs, "text", ("text", "other"), ("other",)).collect()
    single = fingerprint(fingerprint(pairs, "text", "f"), "other", "g").select(
        "doc_id", "source", as_text(F.col("f")), as_text(F.col("g")), likeness(F.col("f"), F.col("g"))).collect()
    assert sorted(map(str, map(tuple, rows))) == sorted(map(str, map(tuple, single)))
    assert compare_texts(pairs.limit(0), "text", ("text",), ("other",)).count() == 0
