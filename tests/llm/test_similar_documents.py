import random

from tidemark.llm.components import connected_groups
from tidemark.llm.similar_documents import keep_one_of_each, similar_documents


def test_links_match_a_comparison_of_all_pairs(spark, odd_documents):
    # Made-up words; each group has one text and copies with one to three words changed.
    rng = random.Random(4)
    texts = [r["text"] for r in odd_documents.collect()]
    for _ in range(12):
        words = [rng.choice("abcdefghijklm") * rng.randrange(1, 9) for _ in range(rng.randrange(6, 120))]
        for _ in range(rng.randrange(1, 9)):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    runs = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in (str(t or "").replace("\x85", "-").replace("\u3000", "-")
            .replace("\u00a0", "-").split() for t in texts)]
    alike = [{j for j, b in enumerate(runs) if j != i and a and len(a & b) >= 0.8 * len(a | b)} for i, a in enumerate(runs)]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min([group[i], *(group[j] for j in alike[i])]) for i in range(len(texts))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(map(tuple, similar_documents(df).collect())) == [(i, group[i], len(alike[i])) for i in range(len(texts))]
    assert sorted(r["doc_id"] for r in keep_one_of_each(df).collect()) == sorted(set(group))


def test_groups_of_a_long_path_a_star_and_a_circle(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 202), (202, 200), (300, 300), (None, 5)]
    groups = {r["node"]: r["group"] for r in connected_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert groups == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 140)} | {i: 200 for i in (200, 201, 202)}
