"""Portfolios by customer and flood zone against a plain reading of the change log."""

import os
from collections import defaultdict
from decimal import Decimal

import cdc_oracle as plain
import pytest
from pyspark.sql import functions as F

from tidemark.plans import cdc_jobs, silver_jobs
from tidemark.sources.sinks import read_current


def _live(folder):
    tables = defaultdict(dict)
    for (_, topic, pk), event in plain.latest(plain.events(plain.load(folder))).items():
        tables[topic.split(".")[-1]][pk] = event["after"]
    return tables


def _claims(live):
    """Number and sum paid by policy key."""
    found = defaultdict(lambda: [0, Decimal(0)])
    for row in live["Claims"].values():
        key = None if row.get("PolicyId") is None else f"SQLSERVER:{row['PolicyId']}"
        found[key][0] += 1
        found[key][1] += plain.decimal4(row.get("AmountPaidOnBuildingClaim")) or 0
    for row in live["CLAIM"].values():
        policy = row.get("POLICY_RECORD_ID")
        key = None if policy is None else f"ORACLE:{plain.b64_int(policy)}"
        found[key][0] += 1
        found[key][1] += plain.decimal4(row.get("AMOUNT_PAID_ON_BUILDING_CLAIM")) or 0
    return found


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_zone_experience(spark, data_root, name):
    folder = os.path.join(data_root, name)
    live = _live(folder)
    zones, premiums = defaultdict(set), defaultdict(Decimal)
    for unit in live["PolicyUnit"].values():
        key = f"SQLSERVER:{unit.get('PolicyId')}"
        zones[key].add((live["Risks"].get(str(unit.get("RiskId"))) or {}).get("RatedFloodZone"))
        row = live["PremiumFinancial"].get(str(unit.get("PremiumFinancialId"))) or {}
        premiums[key] += plain.decimal4(row.get("TotalInsurancePremiumOfThePolicy")) or 0
    for pk, row in live["POLICY_BUILDING_RISK"].items():
        zones[f"ORACLE:{pk}"].add(row.get("RATED_FLOOD_ZONE"))
    for pk, row in live["POLICY_PREMIUM_FINANCIAL"].items():
        premiums[f"ORACLE:{pk}"] += plain.decimal4(row.get("TOTAL_INSURANCE_PREMIUM_OF_THE_POLICY")) or 0
    claims = _claims(live)
    wanted = defaultdict(lambda: [0, Decimal(0), 0, Decimal(0)])
    for system, table in (("SQLSERVER", "Policy"), ("ORACLE", "POLICY")):
        for pk in live[table]:
            key = f"{system}:{pk}"
            named = [z.strip(" ").upper() for z in zones[key] if z and z.strip(" ")]
            total = wanted[system, min(named, default=None)]
            for i, n in enumerate((1, premiums[key], *(claims[key] if key in claims else (0, 0)))):
                total[i] += n
    rows = silver_jobs.loss_experience_by_zone(spark, folder).collect()
    assert {(r[0], r[1]): list(r[2:6]) for r in rows} == dict(wanted) and rows
    for r in rows:
        assert r["loss_ratio"] == (pytest.approx(float(r[5]) / float(r[3])) if r[3] else None)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_holder_portfolio_adds_up(spark, data_root, name):
    folder = os.path.join(data_root, name)
    rows = silver_jobs.unified_holder_portfolio(spark, folder).collect()
    holders = {r["canonical_holder_id"] for r in silver_jobs.identity_links(spark, folder).select("canonical_holder_id").collect()}
    assert {r["canonical_holder_id"] for r in rows} - {None} == holders and len(rows) - len(holders) in (0, 1)
    systems = {r["source_system"]: r for r in cdc_jobs.live_policy_cost_by_system(spark, folder).collect()}
    assert sum(r["sqlserver_policies"] for r in rows) == systems["SQLSERVER"]["live_policies"]
    assert sum(r["oracle_policies"] for r in rows) == systems["ORACLE"]["live_policies"]
    assert sum(r["total_policy_cost"] for r in rows) == sum(r["total_policy_cost"] or 0 for r in systems.values())
    claims = _claims(_live(folder))
    assert sum(r["claims"] for r in rows) == sum(n for n, _ in claims.values())
    assert sum(r["building_claims_paid"] for r in rows) == sum(paid for _, paid in claims.values())
    links = silver_jobs.policy_holder_link(spark, folder, require_all_linked=False).groupBy("canonical_holder_id").agg(
        F.collect_set("canonical_policy_key").alias("policies")).collect()
    by_holder = {r["canonical_holder_id"]: r for r in rows}
    for link in links:
        if link["canonical_holder_id"] is not None:
            own = [claims[p] for p in link["policies"] if p in claims]
            row = by_holder[link["canonical_holder_id"]]
            assert (row["claims"], row["building_claims_paid"]) == (sum(n for n, _ in own), sum((p for _, p in own), Decimal(0)))


def test_link_coverage_is_stored_beside_the_links(spark, small_dir, tmp_path):
    link = silver_jobs.policy_holder_link(spark, small_dir, False, str(tmp_path))
    coverage = {r["source_system"]: (r["matched"], r["unmatched"]) for r in read_current(spark, str(tmp_path / "coverage")).collect()}
    wanted = defaultdict(lambda: [0, 0])
    for r in link.collect():
        wanted[r["source_system"]][r["canonical_holder_id"] is None] += 1
    assert coverage == {system: tuple(n) for system, n in wanted.items()} and wanted


def test_published_identities_replace_earlier_ones(spark, data_root, tmp_path):
    for name in ("odd", "sf0.001"):
        row = silver_jobs.verified_publish(spark, os.path.join(data_root, name), out_dir=str(tmp_path)).first()
        assert read_current(spark, str(tmp_path / "holder_links")).count() == row["stored_links"] > 0
        assert read_current(spark, str(tmp_path / "canonical_holders")).count() == row["stored_canonical_ids"]
