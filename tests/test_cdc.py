"""Change-log operators against a plain-Python reading of the same log."""

from collections import Counter
from decimal import Decimal

import pytest

from cdc_oracle import decimal4, events, latest, load
from tidemark.operators import cdc
from tidemark.plans import cdc_jobs
from tidemark.sources.sinks import read_current


@pytest.fixture(scope="module", params=["mid", "odd"])
def log_dir(request, mid_dir, odd_dir):
    return mid_dir if request.param == "mid" else odd_dir


@pytest.fixture(scope="module")
def oracle(log_dir):
    rows = load(log_dir)
    evs = events(rows)
    return rows, evs, latest(evs)


def test_events_match(spark, log_dir, oracle):
    _, evs, _ = oracle
    got = Counter(tuple(r) for r in cdc_jobs.cdc_events(spark, log_dir).select("topic", "partition", "offset", "op", "pk").collect())
    want = Counter((e["topic"], e["partition"], e["offset"], e["op"], e["pk"]) for e in evs)
    assert got == want


def test_latest_state_match(spark, log_dir, oracle):
    _, _, live = oracle
    got = {(r.source_system, r.topic, r.pk): (r.op, r.partition, r.offset) for r in cdc_jobs.cdc_latest_state(spark, log_dir).collect()}
    want = {k: (v["op"], v["partition"], v["offset"]) for k, v in live.items()}
    assert got == want


def test_live_policy_cost_match(spark, log_dir, oracle):
    _, _, live = oracle
    pol = {k: v for k, v in live.items() if k[1].endswith(".dbo.Policy") or k[1].endswith("CARRIERB.POLICY")}
    units = [v["after"] for k, v in live.items() if k[1].endswith(".dbo.PolicyUnit")]
    terms = {k[2]: decimal4(v["after"].get("PolicyCost")) for k, v in live.items() if k[1].endswith(".dbo.PolicyTerms")}
    contracts = {k[2]: decimal4(v["after"].get("POLICY_COST")) for k, v in live.items() if k[1].endswith("POLICY_CONTRACT")}
    want = {}
    for (system, _, pk) in pol:
        costs = []
        if system == "SQLSERVER":
            for u in units:
                if u.get("PolicyId") is not None and str(u["PolicyId"]) == pk and u.get("PolicyTermsId") is not None:
                    c = terms.get(str(u["PolicyTermsId"]))
                    if c is not None:
                        costs.append(c)
        elif contracts.get(pk) is not None:
            costs.append(contracts[pk])
        n, w, t = want.get(system, (0, 0, None))
        want[system] = (n + 1, w + (1 if costs else 0), (t or Decimal(0)) + sum(costs) if costs or t is not None else t)
    got = {r.source_system: (r.live_policies, r.policies_with_cost, r.total_policy_cost)
           for r in cdc_jobs.live_policy_cost_by_system(spark, log_dir).collect()}
    assert got == want


def test_exactly_once_and_gaps(spark, log_dir, oracle):
    rows, _, _ = oracle
    pos = Counter((r["topic"], r["partition"], r["offset"]) for r in rows)
    rep = {(r.topic, r.partition): r for r in cdc_jobs.check_exactly_once(spark, log_dir).collect()}
    for (t, p), r in rep.items():
        mine = {k: n for k, n in pos.items() if k[:2] == (t, p)}
        assert r.rows == sum(mine.values()) and r.distinct_positions == len(mine)
        assert r.repeated_positions == sum(1 for n in mine.values() if n > 1)
    gaps = set()
    for tp in {k[:2] for k in pos}:
        offs = sorted({k[2] for k in pos if k[:2] == tp})
        gaps |= {(tp[0], tp[1], a + 1, b - 1) for a, b in zip(offs, offs[1:]) if b > a + 1}
    got = {(r.topic, r.partition, r.gap_start, r.gap_end) for r in cdc_jobs.offset_gaps(spark, log_dir).collect()}
    assert got == gaps


def test_offset_gaps_across_buckets(spark):
    df = spark.createDataFrame([("t", 0, o) for o in [0, 1, 5, 6, 40, 41, 42, 100]], "topic string, partition int, offset long")
    got = sorted((r.gap_start, r.gap_end, r.missing_count) for r in cdc.offset_gaps(df, bucket_size=8).collect())
    assert got == [(2, 4, 3), (7, 39, 33), (43, 99, 57)]


def test_tail_keeps_three_distinct_positions(spark, log_dir, oracle):
    rows, _, _ = oracle
    got = cdc_jobs.cdc_tail(spark, log_dir).collect()
    by_topic = Counter(r.topic for r in got)
    for topic, n in by_topic.items():
        distinct = {(r["offset"], r["partition"]) for r in rows if r["topic"] == topic}
        assert n == min(3, len(distinct))
        want = sorted(distinct, reverse=True)[:3]
        assert sorted(((r.offset, r.partition) for r in got if r.topic == topic), reverse=True) == want


def test_approx_keys_within_five_percent(spark, log_dir, oracle):
    rows, _, _ = oracle
    exact = Counter()
    seen = {}
    for r in rows:
        if r["key_raw"] is not None:
            seen.setdefault(r["topic"], set()).add(r["key_raw"])
    exact = {t: len(s) for t, s in seen.items()}
    for r in cdc_jobs.approx_distinct_keys_per_topic(spark, log_dir).collect():
        e = exact.get(r.topic, 0)
        assert abs(r.approx_distinct_keys - e) <= 0.05 * e


def test_every_row_is_accounted_for(spark, log_dir, oracle, tmp_path):
    rows, evs, live = oracle
    by_position = {}
    for r in rows:
        by_position.setdefault((r["topic"], r["partition"], r["offset"]), []).append(r)
    happened = {(e["topic"], e["partition"], e["offset"]): e for e in evs}
    newest = {}
    for (topic, partition, offset), e in happened.items():
        newest[topic, e["pk"]] = max(newest.get((topic, e["pk"]), (-1, -1, "")), (offset, partition, e["op"]))
    want = {}
    for place, stored in by_position.items():
        e = happened.get(place)
        kind = ("tombstones" if all(r["value_raw"] is None for r in stored) else "unusable") if e is None else (
            "superseded" if newest[place[0], e["pk"]][:2] != (place[2], place[1]) else "deleted" if e["op"] == "d" else "live")
        counts = want.setdefault(place[0], Counter())
        counts.update({"rows": len(stored), "repeated_rows": len(stored) - 1, kind: 1})
    found = {r.topic: r for r in cdc_jobs.bronze_row_accounting(spark, log_dir, str(tmp_path)).collect()}
    names = ("rows", "repeated_rows", "tombstones", "unusable", "superseded", "deleted", "live")
    assert {t: tuple(r[n] for n in names) for t, r in found.items()} == {t: tuple(c[n] for n in names) for t, c in want.items()}
    assert sum(r.live for r in found.values()) == len(live)
    quarantine = read_current(spark, f"{tmp_path}/quarantine").collect()
    assert len(quarantine) == sum(r.unusable for r in found.values())
    assert all(bytes(r.value_raw) == by_position[r.topic, r.partition, r.offset][0]["value_raw"] for r in quarantine)


def test_made_up_odd_records_are_set_aside(spark):
    """Records made up for the test: broken text, an unknown operation, no key, a tombstone, and one position with two contents."""
    topic = "carrier_a.underwriting.dbo.Policy"
    values = ["not json", "[1]", '{"payload": null}', '{"payload": {"op": "x", "after": {"PolicyId": 1}}}', '{"payload": {"op": "c", "after": {"a": 1}}}',
              None, '{"payload": {"op": "c", "after": {"PolicyId": 1}}}', '{"payload": {"op": "d", "before": {"PolicyId": 1}}}']
    rows = [(i, v) for i, v in enumerate(values)] + [(5, None), (6, values[6]), (0, values[6]), (1, None)]
    log = spark.createDataFrame([("SQLSERVER", topic, 0, i, None, None, v and v.encode(), None) for i, v in rows],
                                "source_system string, topic string, partition int, offset long, kafka_timestamp timestamp, "
                                "key_raw binary, value_raw binary, ingested_at timestamp")
    classified = cdc.classified_rows(log)
    positions = cdc.classified_positions(classified)
    assert tuple(cdc.row_accounting(positions).first())[2:] == (12, 4, 1, 4, 2, 1, 0)
    assert {r.offset: r.reason for r in cdc.quarantined(classified, positions).collect()} == {
        1: "no change record", 2: "no change record", 3: "unknown operation", 4: "no key"}
    assert cdc.row_accounting(cdc.classified_positions(cdc.classified_rows(log.limit(0)))).count() == 0


def test_events_have_a_key_in_an_image_or_the_message_key(spark):
    """Records made up for the test: each place that can hold the key, none, an unknown operation and broken text."""
    records = [
        ('{"payload": {"op": "u", "before": {"POLICY_RECORD_ID": "BQ=="}, "after": {"POLICY_RECORD_ID": "Bg=="}}}', '{"POLICY_RECORD_ID": "Bw=="}'),
        ('{"payload": {"op": "d", "before": {"POLICY_RECORD_ID": "BQ=="}, "after": null}}', None),
        ('{"payload": {"op": "d"}}', '{"payload": {"POLICY_RECORD_ID": "Bw=="}}'),
        ('{"payload": {"op": "c", "after": {"POLICY_RECORD_ID": null}}}', '{"OTHER": "Bw=="}'),
        ('{"payload": {"op": "x", "after": {"POLICY_RECORD_ID": "Bg=="}}}', '{"POLICY_RECORD_ID": "Bw=="}'),
        ('{"payload": {"after": {"POLICY_RECORD_ID": "Bg=="}}}', '{"POLICY_RECORD_ID": "Bw=="}'),
        ("not json", '{"POLICY_RECORD_ID": "Bw=="}'), (None, '{"POLICY_RECORD_ID": "Bw=="}')]
    log = spark.createDataFrame([("ORACLE", "carrier_b_v2.CARRIERB.POLICY", 0, i, None, k and k.encode(), v and v.encode())
                                 for i, (v, k) in enumerate(records)],
                                "source_system string, topic string, partition int, offset long, kafka_timestamp timestamp, "
                                "key_raw binary, value_raw binary")
    found = cdc.cdc_events(log)
    assert {r.offset: (r.op, r.pk) for r in found.collect()} == {0: ("u", "6"), 1: ("d", "5"), 2: ("d", "7")}


def test_events_parse_a_value_few_times(spark, small_dir):
    """Spark copies a parsed value into each use of it in a filter, and parses it again for every copy."""
    plan = cdc_jobs.cdc_latest_state(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert 1 <= plan.count("cast(value_raw") <= 5


def test_newest_declared_schema_is_parsed_once_a_value(spark):
    """Records made up for the test: the newest ones of the first topic declare nothing, and no record of the second does."""
    declared = '{"schema": {"fields": [{"field": "after", "fields": [{"field": "%s", "type": "string"}]}]}, "payload": {"op": "c"}}'
    rows = [("a", 0, 1, declared % "old"), ("a", 1, 2, declared % "new"), ("a", 0, 2, declared % "other"), ("a", 0, 3, '{"payload": {"op": "c"}}'),
            ("a", 0, 4, "not json"), ("a", 0, 5, None), ("b", 0, 1, '{"payload": {"op": "c"}}'), (None, 0, 1, declared % "untitled")]
    log = spark.createDataFrame([(t, p, o, v and v.encode()) for t, p, o, v in rows], "topic string, partition int, offset long, value_raw binary")
    newest = cdc.newest_schemas(log)
    assert {r.topic: [f.field for f in r.fields] for r in newest.collect()} == {"a": ["new"], None: ["untitled"]}
    assert newest._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1
