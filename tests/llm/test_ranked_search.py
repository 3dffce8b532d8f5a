import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tidemark.llm import ranked_search
from tidemark.llm.ranked_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
WORDS = "the of a and river bank Flood flood zone rate É é 漢字 x1 2024 policy claim water level dam".split()


def expected(documents, queries, size=10):
    counts = [(doc, Counter(TERM.findall((text or "").translate(LOWER)))) for doc, text in documents]
    own = Counter(term for _, terms in counts for term in terms)
    n, total = sum(bool(terms) for _, terms in counts), sum(terms.total() for _, terms in counts)
    asked = defaultdict(set)
    for item, text in queries:
        asked[item] |= set(TERM.findall((text or "").translate(LOWER)))
    out = set()
    for item, terms in asked.items():
        scored = []
        for doc, found in counts:
            m = 10 + 90 * found.total() * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * own[t] + 1))) * (10**9 * found[t] // (1000 * found[t] + 8 * m))
                        for t in terms if t in found)
            if score > 0 and doc is not None:
                scored.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:size], 1)}
    return out


@pytest.fixture(scope="module")
def made(odd_documents):
    rng = random.Random(8)
    text = lambda most: " ".join(rng.choice(WORDS[:rng.randrange(1, len(WORDS) + 1)]) for _ in range(rng.randrange(most)))
    documents = [(100 + i, text(60)) for i in range(900)] + [(2000 + i, "the flood of the river, the flood") for i in range(80)]
    documents += [(5000 + i, r["text"]) for i, r in enumerate(odd_documents.collect())] + [(None, "dam")]
    queries = [(i, text(15)) for i in range(30)] + [(40, None), (41, ""), (42, "unheard"), (43, "the"), (44, "dam"), (44, "dam"), (44, "Level")]
    return documents, queries


@pytest.mark.parametrize("entries, pass_bytes", [(8 << 20, 2 << 20), (3000, 900)])
def test_equals_scores_of_all_documents(spark, monkeypatch, made, entries, pass_bytes):
    monkeypatch.setattr(ranked_search, "TABLE_ENTRIES", entries)
    monkeypatch.setattr(ranked_search, "PASS_BYTES", pass_bytes)
    documents = spark.createDataFrame(made[0], "doc_id long, text string").withColumn("terms", F.lit("x")).withColumn("length", F.lit(1))
    found = rank_documents(documents, spark.createDataFrame(made[1], "item_id long, text string")).collect()
    assert len(found) == len(set(found)) > 200
    assert set(map(tuple, found)) == expected(*made)


def test_no_documents_and_no_queries(spark, made):
    documents, queries = (spark.createDataFrame(rows, f"{name} long, text string") for rows, name in zip(made, ("doc_id", "item_id")))
    assert rank_documents(documents.limit(0), queries).count() == 0
    assert rank_documents(documents, queries.limit(0)).count() == 0
