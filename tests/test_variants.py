"""Near-duplicate policies within a group, against plain counting."""

import os
from collections import Counter, defaultdict

import pytest

from tidemark.plans import prep_jobs

COMPARED = ("ratedFloodZone", "floodZoneCurrent", "rolloverTransferCode", "policyCost", "totalBuildingInsuranceCoverage",
            "primaryResidenceIndicator")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def groups(request, spark, data_root):
    """The folder, and the variants of each group with their numbers of rows."""
    folder = os.path.join(data_root, request.param)
    found = defaultdict(Counter)
    for group, *values in prep_jobs.signed_policies(spark, folder).select("geo_group_series", *COMPARED).collect():
        found[group][tuple(values)] += 1
    return folder, found


def scores(found):
    """Group, column, value, how many variants have it, and how many there are."""
    for group, variants in found.items():
        for i, column in enumerate(COMPARED):
            same = Counter(v[i] for v in variants)
            for v in variants:
                yield group, column, v[i], same[v[i]], len(variants)


def counted(df, *columns):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.select(*columns).collect())


def test_variants(spark, groups):
    folder, found = groups
    want = Counter((g, *v, len(variants), n) for g, variants in found.items() for v, n in variants.items())
    assert counted(prep_jobs.group_variants(spark, folder), "geo_group_series", *COMPARED, "variants_in_group", "row_count") == want


def test_scores(spark, groups):
    folder, found = groups
    as_text = lambda v: str(v).lower() if isinstance(v, bool) else None if v is None else str(v)
    want = Counter((g, c, as_text(v), same, (n - same) / (n - 1) if n > 1 else None) for g, c, v, same, n in scores(found))
    assert counted(prep_jobs.variant_discrimination(spark, folder), "geo_group_series", "column_name", "value", "value_count",
                   "discrimination_score") == want


def test_patterns(spark, groups):
    folder, found = groups
    changed = defaultdict(set)
    for g, c, _, same, n in scores(found):
        if same < n:
            changed[g].add(c)
    want = Counter(tuple(sorted(columns)) for columns in changed.values())
    got = [(tuple(r["changed_columns"]), r["groups_count"]) for r in prep_jobs.pattern_frequency(spark, folder).collect()]
    assert got == sorted(want.items(), key=lambda p: (-p[1], p[0]))
    sample = Counter(tuple(r["changed_columns"]) for r in prep_jobs.pattern_sample(spark, folder).collect())
    assert sample == {p: min(n, 5) for p, n in want.items()}


def test_column_summaries(spark, groups):
    folder, found = groups
    alone, values = defaultdict(set), defaultdict(set)
    for g, c, v, same, n in scores(found):
        values[g, c] |= {v} - {None}
        if n > 1 and same == 1:
            alone[c].add(g)
    single = sum(len(variants) == 1 for variants in found.values())
    assert counted(prep_jobs.column_importance(spark, folder), "column_name", "groups") == Counter(
        [(c, len(alone[c])) for c in COMPARED] + [("one_variant_group", single)])
    sizes = Counter((c, len(v)) for (_, c), v in values.items() if len(v) == 1 or len(v) > 2)
    assert counted(prep_jobs.rankable_columns(spark, folder), "column_name", "distinct_values", "kind", "groups") == Counter(
        (c, n, "constant" if n == 1 else "rankable", groups_) for (c, n), groups_ in sizes.items())
