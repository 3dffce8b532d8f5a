"""Claims linked to policies, against a loop over all records of a block."""

import os
import re
from collections import Counter, defaultdict

import pytest

from tidemark.plans import prep_jobs
from tidemark.presets import feeds as fp

BLOCK = ("reportedZipCode", "occupancyType", "originalNBDate", "preFIRMIndicator")
PLACEHOLDER = re.compile(r"|null|na|unknown|currently\s+unavailable|not\s+applicable", re.IGNORECASE)


def eligible(records, dated):
    """One record for each id whose block columns all say something."""
    usable = lambda v: v is not None and not PLACEHOLDER.fullmatch(str(v).strip(" "))
    return {r["id"]: r for r in records if r["id"] is not None and all(usable(r[c]) for c in BLOCK) and dated(r)}


def grades(claim, policy):
    a, b = claim["originalConstructionDate"], policy["originalConstructionDate"]
    built = ("date_missing_in_both" if a is None and b is None else "date_missing_in_claim" if a is None
             else "date_missing_in_policy" if b is None else "equal" if a == b else "different")

    def compared(*columns):
        pairs = [(claim[c], policy[c]) for c in columns]
        if any(None in pair for pair in pairs):
            return "missing"
        return "equal" if all(x == y for x, y in pairs) else "different"

    return built, compared("totalBuildingInsuranceCoverage"), compared("latitude", "longitude")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def linked(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    typed = [job(spark, folder).collect() for job in (prep_jobs.normalize_policy_types, prep_jobs.normalize_claim_types)]
    policies = eligible(typed[0], lambda r: None not in (r["policyEffectiveDate"], r["policyTerminationDate"])
                        and r["policyEffectiveDate"] < r["policyTerminationDate"])
    claims = eligible(typed[1], lambda r: r["dateOfLoss"] is not None)
    blocks = defaultdict(list)
    for p in policies.values():
        blocks[tuple(p[c] for c in BLOCK)].append(p)
    pairs = [(c, p) for c in claims.values() for p in blocks[tuple(c[x] for x in BLOCK)]
             if p["policyEffectiveDate"] <= c["dateOfLoss"] < p["policyTerminationDate"]]
    assert pairs
    return folder, pairs


def test_every_pair_is_linked_and_graded(spark, linked):
    folder, pairs = linked
    got = prep_jobs.claim_policy_linkage(spark, folder).select(
        "claim_record_id", "policy_record_id", "construction_date_status", "coverage_status", "coordinates_status")
    assert Counter(map(tuple, got.collect())) == Counter((c["id"], p["id"], *grades(c, p)) for c, p in pairs)


def test_best_policy_has_most_equal_grades(spark, linked):
    folder, pairs = linked
    candidates = defaultdict(list)
    for c, p in pairs:
        candidates[c["id"]].append((-grades(c, p).count("equal"), p["id"]))
    want = {(claim, min(found)[1], -min(found)[0], len(found)) for claim, found in candidates.items()}
    assert set(map(tuple, prep_jobs.claim_best_policy(spark, folder).collect())) == want


def test_metrics_count_different_values(spark, linked):
    folder, pairs = linked
    different = lambda values: len(set(values))
    got = prep_jobs.match_metrics(spark, folder).first().asDict()
    want = {"pairs": len(pairs), "distinct_claims": different(c["id"] for c, _ in pairs),
            "distinct_policies": different(p["id"] for _, p in pairs),
            "distinct_claim_signatures": different(tuple(c[x] for x in fp.CLAIM_SIGNATURE_COLUMNS) for c, _ in pairs),
            "distinct_policy_signatures": different(tuple(p[x] for x in fp.POLICY_SIGNATURE_COLUMNS) for _, p in pairs),
            "distinct_blocks": different(tuple(c[x] for x in BLOCK) for c, _ in pairs)}
    assert got == want
    near = prep_jobs.approx_match_metrics(spark, folder).first()
    assert near["pairs"] == len(pairs) and near["approx_claims"] == pytest.approx(want["distinct_claims"], rel=0.05)
