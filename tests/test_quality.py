"""Checks of the Silver tables on rows made up for the tests."""

from tidemark.operators import quality


def _table(spark, keys):
    return spark.createDataFrame([(k,) for k in keys], "canonical_policy_key string")


def test_integrity_suite_counts_every_violation(spark):
    policies = _table(spark, ["P:1", "P:2", "P:2", "P:3", None, None])
    claims = spark.createDataFrame([("C:1", "P:1"), ("C:1", "P:9"), ("C:2", None), ("C:3", "P:9"), (None, "P:2"), (None, "P:2")],
                                   "canonical_claim_key string, canonical_policy_key string")
    extensions = {"terms": _table(spark, ["P:1", "P:1", "P:2", "P:8", "P:8", "P:9", None, None, None]), "risks": _table(spark, []),
                  "rating": _table(spark, ["P:1", "P:2", "P:3"])}
    report = quality.integrity_suite(policies, claims, extensions)
    # The policies without a key count as one that no row can cover.
    want = {"terms": (3, 2, 2, 2), "risks": (0, 0, 0, 4), "rating": (0, 0, 0, 1)}
    names = ("null_key", "duplicate_key", "orphan_key", "uncovered_policy")
    assert {r.check_name: (r.actual, r.expected, r.status) for r in report.collect()} == {
        name: (n, 0, "FAIL" if n else "PASS") for name, n in
        [(f"{e}_{c}", n) for e, counts in want.items() for c, n in zip(names, counts)] + [("claim_orphan", 3), ("claim_duplicate_key", 2)]}
    empty = quality.integrity_suite(policies.limit(0), claims.limit(0), {e: t.limit(0) for e, t in extensions.items()})
    assert [r.actual for r in empty.collect()] == [0] * 14


def test_integrity_suite_needs_no_join(spark):
    claims = spark.createDataFrame([("C:1", "P:1")], "canonical_claim_key string, canonical_policy_key string")
    report = quality.integrity_suite(_table(spark, ["P:1"]), claims, {e: _table(spark, ["P:1"]) for e in ("terms", "risks")})
    assert "Join" not in report._jdf.queryExecution().optimizedPlan().toString()
