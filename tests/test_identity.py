"""Identity resolution against comparisons of all pairs in plain Python."""

import hashlib
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tidemark.operators import identity
from tidemark.plans import silver_jobs

ATTRIBUTES = ("email", "name", "birth_year", "sex", "state")
CLIENTS = ("source_system string, holder_context string, source_primary_key string, full_name string, first_name string, "
           "last_name string, state string, state_code string, sex string, email string, birth_year int")


def norm(text):
    return None if text is None else re.sub(r"[ \t\n\x0b\f\r]+", " ", text.strip(" ").lower())


def attributes(c):
    name = c["full_name"] if c["source_system"] == "SQLSERVER" else (
        None if None in (c["first_name"], c["last_name"]) else c["first_name"] + " " + c["last_name"])
    year = None if c["birth_year"] is None else str(c["birth_year"])
    return norm(c["email"]) or None, norm(name), year, norm(c["sex"]), norm(c["state"] if c["state"] is not None else c["state_code"])


def agreeing(a, b):
    return [x is not None and x == y for x, y in zip(a, b)]


def compared(clients):
    """Every cross-system pair that agrees on at least four attributes."""
    sides = defaultdict(list)
    for c in clients:
        sides[c["source_system"]].append((c, attributes(c)))
    by_value = defaultdict(set)
    for i, (_, b) in enumerate(sides["ORACLE"]):
        for at in (0, 1):
            by_value[at, b[at]].add(i)
    for c, a in sides["SQLSERVER"]:
        for i in by_value[0, a[0]] | by_value[1, a[1]]:
            o, b = sides["ORACLE"][i]
            if sum(agreeing(a, b)) >= 4:
                yield c, o, a, b


def near(clients):
    out = Counter()
    for c, o, a, b in compared(clients):
        same = agreeing(a, b)
        if sum(same) == 4:
            at = same.index(False)
            x, y = a[at] or None, b[at] or None
            out[c["source_primary_key"], o["source_primary_key"], c["holder_context"], o["holder_context"], ATTRIBUTES[at],
                "different" if x and y else "missing", x, y] += 1
    return out


@pytest.fixture(scope="module", params=["mid_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def tables(folder):
    return [pq.read_table(f"{folder}/{name}.parquet").to_pylist() for name in ("source_holders", "client_candidates")]


def test_review_queue(spark, folder, tables):
    found = Counter(map(tuple, silver_jobs.identity_review_queue(spark, folder).collect()))
    assert found == near(tables[1])
    matched = {(r.sqlserver_primary_key, r.oracle_primary_key) for r in silver_jobs.identity_pairs(spark, folder).collect()}
    assert matched and not matched & {key[:2] for key in found}


def test_near_pairs_of_made_up_clients(spark):
    def row(system, key, name, state, email, year=1980, sex="F"):
        first, last = (None, None) if system == "SQLSERVER" or name is None else name.split(" ", 1)
        ss = system == "SQLSERVER"
        return (system, "c" + key, key, name if ss else None, first, last, state if ss else None, None if ss else state, sex, email, year)

    clients = [row("SQLSERVER", "1", "Ann  Lee", "TX", " A@X.org "), row("ORACLE", "2", "ann lee", "tx", "a@x.org"),
               row("ORACLE", "3", "Ann Lee", "TX", " "), row("ORACLE", "4", "Ann Lee", "TX", None), row("ORACLE", "5", "Ann Lee", "TX", "b@x.org"),
               row("ORACLE", "6", "Ann Lee", "TX", "a@x.org", 1981), row("ORACLE", "7", "Ann Lee", "FL", "a@x.org", 1981),
               row("ORACLE", "8", None, "TX", "a@x.org"), row("SQLSERVER", "9", "Ann Lee", "TX", None), row("ORACLE", "10", "Ann Lee", "TX", "a@x.org", sex="")]
    df = spark.createDataFrame(clients, CLIENTS)
    found = {tuple(r) for r in identity.near_pairs(df).collect()}
    assert found == set(near([r.asDict() for r in df.collect()]))
    assert {(k[1], k[4], k[5]) for k in found if k[0] == "1"} == {
        ("3", "email", "missing"), ("4", "email", "missing"), ("5", "email", "different"), ("6", "birth_year", "different"),
        ("8", "name", "missing"), ("10", "sex", "missing")}
    assert identity.near_pairs(df.limit(0)).count() == 0


def test_links_and_audits(spark, folder, tables):
    holders, clients = tables
    pairs = [(c, o, a) for c, o, a, b in compared(clients) if all(agreeing(a, b))]
    assert {(r.sqlserver_primary_key, r.oracle_primary_key, r.email_normalized) for r in silver_jobs.identity_pairs(spark, folder).collect()} == {
        (c["source_primary_key"], o["source_primary_key"], a[0]) for c, o, a in pairs}
    emails = {(c["source_system"], c["source_primary_key"]): attributes(c)[0] for c in clients}
    paired = {(x["source_system"], x["source_primary_key"]) for c, o, _ in pairs for x in (c, o)}
    want = {}
    for h in holders:
        key = h["source_system"], h["source_primary_key"]
        own = "EMAIL:" + hashlib.sha256(emails[key].encode()).hexdigest() if key in paired else f"SOURCE:{key[0]}:{h['holder_context']}"
        want[key] = (h["holder_context"], emails.get(key), own)
    found = silver_jobs.holder_identity(spark, folder).collect()
    assert len(found) == len(holders)
    assert {(r.source_system, r.source_primary_key): (r.holder_context, r.email_normalized, r.canonical_holder_id) for r in found} == want

    ids = defaultdict(list)
    for (system, _), (_, email, own) in want.items():
        ids[own].append((system, email))
    assert {tuple(r) for r in silver_jobs.canonical_holders(spark, folder).collect()} == {
        (own, min((e for _, e in rows if e), default=None), len(rows), len({s for s, _ in rows})) for own, rows in ids.items()}

    check = silver_jobs.check_identity(spark, folder).first()
    assert check.passed and (check.holders, check.clients, check.pairs, check.canonical_ids) == (len(holders), len(clients), len(pairs), len(ids))
    systems = defaultdict(set)
    for (system, _), (_, email, _) in want.items():
        systems[email].add(system)
    for r in silver_jobs.identity_audit(spark, folder).collect():
        own = [(email, i) for (system, _), (_, email, i) in want.items() if system == r.source_system]
        assert (r.holders, r.holders_with_email) == (len(own), sum(e is not None for e, _ in own))
        assert r.distinct_emails == len({e for e, _ in own if e is not None})
        assert r.shared_emails == len({e for e, _ in own if e is not None and len(systems[e]) > 1})
        assert r.multi_system_ids == len({i for _, i in own if len({s for s, _ in ids[i]}) > 1})
    shared = silver_jobs.gold_duplicate_matrix(spark, folder).collect()
    assert sum(r[-1] for r in shared if r[0] != r[1]) in (len(pairs), 2 * len(pairs))
