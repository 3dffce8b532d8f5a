"""Synthetic customers: every draw follows from the holder's own context."""

import os
from bisect import bisect_right

import pytest
import xxhash

from tidemark.plans import prep_jobs


def ticket(context, name, n):
    seed = xxhash.xxh64_intdigest(context.encode(), 42)
    h = xxhash.xxh64_intdigest(name.encode(), seed)
    return (h - (1 << 64) if h >> 63 else h) % n


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def by_holder(df):
    return {r["holder_context"]: r for r in df.collect()}


def test_classes_and_demographics(spark, folder):
    kinds = [("has_condo_association_signal", "CONDO_ASSOCIATION"), ("has_non_profit_signal", "NON_PROFIT"),
             ("has_religious_signal", "RELIGIOUS"), ("has_small_business_signal", "SMALL_BUSINESS")]
    signals = by_holder(prep_jobs.holder_signals(spark, folder))
    classes = {h: next((kind for signal, kind in kinds if r[signal]), "PERSON") for h, r in signals.items()}
    assert {h: r["holder_type"] for h, r in by_holder(prep_jobs.classify_holder(spark, folder)).items()} == classes
    want = {}
    for h, r in by_holder(prep_jobs.holder_rollup(spark, folder)).items():
        if classes[h] == "PERSON" and max(r["policy_counts"], default=0) == 1:
            age, first = 20 + ticket(h, "AGE", 61), r["first_policy_effective"]
            want[h] = (h, age, "F" if ticket(h, "SEX", 2) else "M", first and first.year - age, r["property_state"])
    assert want
    assert {h: tuple(r) for h, r in by_holder(prep_jobs.assign_demographics(spark, folder)).items()} == want


def test_names(spark, folder):
    people = by_holder(prep_jobs.assign_demographics(spark, folder))
    ranks = sorted(prep_jobs.surname_thresholds(spark, folder).select("threshold", "last_name").collect())
    total = ranks[-1][0]
    surnames = {h: ranks[bisect_right([t for t, _ in ranks], ticket(h, "last_name", total))][1] for h in list(people)[:200]}
    got = by_holder(prep_jobs.weighted_surname(spark, folder))
    assert got.keys() == people.keys()
    assert {h: got[h]["last_name"] for h in surnames} == surnames
    pools = {(r["state"], r["sex"], r["year"]): r for r in prep_jobs.weighted_name_pool(spark, folder).collect()}
    first, filled = by_holder(prep_jobs.weighted_first_name(spark, folder)), by_holder(prep_jobs.fallback_first_name(spark, folder))
    assert first.keys() == filled.keys() == people.keys()
    for h, p in people.items():
        pool = pools.get((p["state_code"], p["sex"], p["birth_year"]))
        drawn = None
        if pool is not None:
            at = ticket(h, "first_name", pool["total_count"])
            drawn = next(n["first_name"] for n in pool["name_pool"] if n["ssa_cum_count"] > at)
        assert first[h]["first_name"] == drawn
        instead = None if None in (p["state_code"], p["birth_year"]) else f"John{p['state_code']}{p['birth_year']}"
        assert tuple(filled[h]) == (h, instead if drawn is None else drawn, drawn is None)
