from pyspark.sql import functions as F

from tidemark.llm.mixing import mix_documents, mix_sources, training_order


def _targets(sizes):
    """Share by weight, again and again until no source is above twice its size."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = dict(zip(names, [3, 1, 2] * len(names)))
    left, out, total = set(names), {}, 1.5 * sum(sizes.values())
    while True:
        each = (total - sum(out.values())) / max(1, sum(weight[s] for s in left))
        full = {s for s in left if each * weight[s] >= 2 * sizes[s]}
        if not full:
            return out | {s: each * weight[s] for s in left}
        out |= {s: 2.0 * sizes[s] for s in full}
        left -= full


def test_mix_meets_the_targets(spark):
    rows = [(i, ["a", "b", "é", None, "d"][i % 5 if i % 3 else 0], i % 90 if i % 7 else None) for i in range(4000)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size int").withColumn("target", F.lit("mine"))
    mixed = mix_sources(df).collect()
    sizes = {}
    for _, source, size in rows:
        sizes[source] = sizes.get(source, 0) + (size or 0)
    targets = _targets(sizes)
    assert len(mixed) == len(rows)
    for source, size in sizes.items():
        own = [r for r in mixed if r["source"] == source]
        taken = sum(len(r["positions"]) * (r["size"] or 0) for r in own)
        assert all(abs(r["target"] - targets[source]) < 1e-6 * size and r["source_size"] == size for r in own)
        assert abs(taken - targets[source]) <= 90 and max(len(r["positions"]) for r in own) <= 2
    order = [r["position"] for r in training_order(mix_sources(df)).collect()]
    assert order == sorted(order) and 0 <= order[0] and order[-1] <= 1
    # The fading source leads early on, the growing one at the end.
    early = lambda s: sum(p < 0.5 for r in mixed if r["source"] == s for p in r["positions"]) / sum(len(r["positions"]) for r in mixed if r["source"] == s)
    assert early("a") > 0.53 and early("d") < 0.45
    assert sorted(map(str, mix_sources(df).collect())) == sorted(map(str, mixed))
    assert mix_sources(df.limit(0)).count() == 0


def test_documents_keep_their_columns(odd_documents):
    rows = mix_documents(odd_documents.selectExpr("*", "1 AS positions", "'x' AS row")).collect()
    # All sources together take one and a half times their words, so with one source every text is taken.
    assert {r["text"] for r in rows} == {r["text"] for r in odd_documents.collect() if (r["text"] or "").strip(" \n\t")}
    assert all(r["source"] == "mine" and 1 <= len(r["positions"]) <= 2 and r["row"] == "x" for r in rows)
