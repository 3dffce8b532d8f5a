"""Silver and Gold tables against a plain-Python reading of the change log."""

import datetime as dt
import json
import os
from collections import Counter

import pytest

import cdc_oracle
from tidemark.plans import cdc_jobs, silver_jobs

EPOCH = dt.date(1970, 1, 1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def log(folder):
    return cdc_oracle.load(folder)


@pytest.fixture(scope="module")
def live(log):
    """Current rows by table name: (system, key, event)."""
    tables = {}
    for (system, topic, pk), event in cdc_oracle.latest(cdc_oracle.events(log)).items():
        tables.setdefault(topic.split(".")[-1], []).append((system, pk, event))
    return tables


def rows(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def key(system, part):
    return None if part is None else f"{system}:{part}"


def text(value):
    return None if value is None else str(value)


def number(b64):
    return None if b64 is None else cdc_oracle.b64_int(b64)


def policies(live):
    return {key(s, pk) for table in ("Policy", "POLICY") for s, pk, _ in live[table]}


def claims(live):
    for system, pk, e in live["Claims"] + live["CLAIM"]:
        a = e["after"]
        if system == "SQLSERVER":
            policy, days = text(a.get("PolicyId")), a.get("DateOfLoss")
        else:
            policy, ms = text(number(a.get("POLICY_RECORD_ID"))), a.get("DATE_OF_LOSS")
            days = None if ms is None else ms // 86_400_000
        yield system, pk, policy, None if days is None else EPOCH + dt.timedelta(days=days), e


def holders(live):
    for system, pk, e in live["Holder"] + live["HOLDER"]:
        a = e["after"]
        names = ("HolderContext", "HolderType") if system == "SQLSERVER" else ("HOLDER_CONTEXT", "HOLDER_TYPE")
        yield system, pk, a.get("HolderId"), a.get(names[0]), a.get(names[1])


def private_clients(live):
    contexts = {number_: context for system, _, number_, context, _ in holders(live) if system == "SQLSERVER"}
    for _, pk, e in live["PrivateClient"]:
        a = e["after"]
        yield ("SQLSERVER", pk, a.get("HolderId"), contexts.get(a.get("HolderId")), a.get("FullName"), None, None,
               a.get("Address"), a.get("Email"), a.get("Sex"), a.get("BirthYear"), a.get("State"), None)
    for _, pk, e in live["PRIVATE_CLIENT"]:
        a = e["after"]
        named = [a.get(f"AP_{n}") if a.get(f"AP_{n}") is not None else a.get(f"AB_{n}") for n in ("PRENOM", "NOM", "ADDRESS", "EMAIL")]
        year = a.get("BIRTH_YEAR")
        yield ("ORACLE", pk, None, a.get("HOLDER_CONTEXT"), None, *named, a.get("SEX"),
               number(year) if isinstance(year, str) else year, None, a.get("STATE_CODE"))


def test_silver_policy(spark, folder, live):
    want = Counter()
    for table in ("Policy", "POLICY"):
        for s, pk, e in live[table]:
            want[key(s, pk), s, pk, text(e["after"].get("HolderId")), e["after"].get("HOLDER_CONTEXT"),
                 e["topic"], e["partition"], e["offset"], e["op"]] += 1
    assert rows(cdc_jobs.silver_policy(spark, folder), "canonical_policy_key", "source_system", "policy_record_id", "holder_id",
                "holder_context", "source_topic", "source_partition", "source_offset", "last_cdc_operation") == want


def test_silver_claim(spark, folder, live):
    want = Counter((key(s, pk), key(s, policy), s, pk, policy, lost, e["offset"]) for s, pk, policy, lost, e in claims(live))
    assert rows(cdc_jobs.silver_claim(spark, folder), "canonical_claim_key", "canonical_policy_key", "source_system", "claim_id",
                "policy_record_id", "date_of_loss", "source_offset") == want


def test_silver_holder(spark, folder, live):
    want = Counter((key(s, context), s, pk, number_, context, kind) for s, pk, number_, context, kind in holders(live))
    assert rows(cdc_jobs.silver_holder(spark, folder), "canonical_holder_key", "source_system", "source_primary_key", "holder_id",
                "holder_context", "holder_type") == want


def test_silver_private_client(spark, folder, live):
    columns = ("source_system", "source_primary_key", "holder_id", "holder_context", "full_name", "first_name", "last_name",
               "address", "email", "sex", "birth_year", "state", "state_code")
    want = Counter(private_clients(live))
    assert rows(cdc_jobs.silver_private_client(spark, folder), *columns) == want
    shared = [c for c in columns if c not in ("holder_id", "address")]
    kept = [columns.index(c) for c in shared]
    assert rows(silver_jobs.client_candidates_from_silver(spark, folder), *shared) == Counter(
        tuple(r[i] for i in kept) for r in private_clients(live))


def test_silver_policy_unit(spark, folder, live):
    names = {"policy_unit_id": "PolicyUnitId", "policy_id": "PolicyId", "property_id": "PropertyId", "building_id": "BuildingId",
             "risk_id": "RiskId", "property_usage_id": "PropertyUsageId", "holder_classification_id": "HolderClassificationId",
             "policy_terms_id": "PolicyTermsId", "policy_rating_id": "PolicyRatingId", "premium_financial_id": "PremiumFinancialId"}
    want = Counter((*[e["after"].get(n) for n in names.values()], key("SQLSERVER", e["after"].get("PolicyId")))
                   for _, _, e in live["PolicyUnit"])
    assert rows(cdc_jobs.silver_policy_unit(spark, folder), *names, "canonical_policy_key") == want


def test_gold_claims_and_clients(spark, folder, live):
    known, by_year = policies(live), {}
    for s, _, policy, lost, _ in claims(live):
        counts = by_year.setdefault((s, lost and lost.year), [0, 0])
        counts[0] += 1
        counts[1] += key(s, policy) not in known
    assert rows(silver_jobs.gold_claims(spark, folder), "source_system", "loss_year", "claims", "orphan_claims") == Counter(
        (*group, *counts) for group, counts in by_year.items())
    persons = {(c[0], c[3]) for c in private_clients(live) if c[3] is not None}
    by_kind = {}
    for s, _, _, context, kind in holders(live):
        counts = by_kind.setdefault((s, kind), [0, 0])
        counts[0] += 1
        counts[1] += (s, context) in persons
    assert rows(silver_jobs.gold_clients(spark, folder), "source_system", "holder_type", "holders", "with_private_client") == Counter(
        (*group, *counts) for group, counts in by_kind.items())


def test_gold_entity_counts(spark, folder, live):
    entities = {"policy": ("Policy", "POLICY"), "claim": ("Claims", "CLAIM"), "holder": ("Holder", "HOLDER"),
                "private_client": ("PrivateClient", "PRIVATE_CLIENT"), "policy_unit": ("PolicyUnit", None)}
    got = {(r["entity"], r["source_system"]): r["record_count"] for r in silver_jobs.gold_entity_counts(spark, folder).collect()}
    for entity, tables in entities.items():
        for system, table in zip(("SQLSERVER", "ORACLE"), tables):
            assert got.pop((entity, system), 0) == len(live.get(table, []))
    for entity, table in [("policy_terms", "POLICY_CONTRACT"), ("risks", "POLICY_BUILDING_RISK"), ("policy_rating", "POLICY_RATING")]:
        assert got[entity, "ORACLE"] == len(live[table])


def test_label_check_counts_every_other_label(spark, folder, live):
    labels = [e["after"].get("SOURCE_SYSTEM") for _, _, e in live["POLICY"]]
    wrong = sum(label != "ORACLE" for label in labels)
    assert tuple(silver_jobs.check_source_label(spark, folder).first()) == (len(labels), wrong, wrong == 0)


def envelope(record):
    try:
        return json.loads(record["value_raw"]) if record["value_raw"] is not None else None
    except ValueError:
        return None


def test_batch_scan_keeps_every_record(spark, folder, log):
    want = Counter()
    for r in log:
        p = (envelope(r) or {}).get("payload") or {}
        source = p.get("source") or {}
        want[r["topic"], r["partition"], r["offset"], r["key_raw"] and r["key_raw"].hex().upper(), p.get("op"), source.get("connector"),
             source.get("table"), p.get("before") is not None, p.get("after") is not None] += 1
    assert rows(cdc_jobs.cdc_batch_scan(spark, folder), "topic", "partition", "offset", "key_hex", "op", "connector", "source_table",
                "has_before", "has_after") == want


def test_inventory_is_the_schema_of_the_newest_event(spark, folder, log):
    newest = {}
    for r in log:
        schema = (envelope(r) or {}).get("schema")
        place = (r["offset"], r["partition"])
        if schema is not None and place > newest.get(r["topic"], ((-1, -1), None))[0]:
            newest[r["topic"]] = place, schema
    want, sizes = Counter(), Counter()
    for topic, (_, schema) in newest.items():
        for f in next(s for s in schema["fields"] if s["field"] == "after")["fields"]:
            given = f.get("parameters") or {}
            want[topic, f["field"], f["type"], f.get("name"), given.get("scale"), given.get("connect.decimal.precision"),
                 f.get("optional", True)] += 1
            sizes[topic] += 1
    assert rows(cdc_jobs.schema_inventory(spark, folder), "topic", "source_column", "connect_type", "logical_type", "decimal_scale",
                "decimal_precision", "nullable") == want
    assert rows(cdc_jobs.inventory_summary(spark, folder), "topic", "column_count") == Counter(sizes.items())


def test_topic_activity_counts_every_row(spark, folder, log):
    assert rows(cdc_jobs.gold_topic_activity(spark, folder), "source_system", "topic", "event_count") == Counter(
        (*group, n) for group, n in Counter((r["source_system"], r["topic"]) for r in log).items())
