import random

from tidemark.llm.automata import FormatAutomaton
from tidemark.llm.secret_scan import CredentialFormats, find_credentials, known_credentials, known_formats, learn_formats


def _hex(rng, n=40):
    return "".join(rng.choice("0123456789abcdef") for _ in range(n))


def test_automaton_prefers_the_format_it_learnt():
    rng = random.Random(1)
    learnt = FormatAutomaton([f"key-{_hex(rng, 12)}" for _ in range(300)])
    assert len(learnt.next) > 1
    assert max(learnt.bits(f"key-{_hex(rng, 12)}") for _ in range(50)) < min(learnt.bits(s) for s in ("mail4.example.com", "KEY_ABCDEF123456"))


def test_held_out_formats():
    # All strings are made up for the test.
    rng = random.Random(2)
    upper = lambda: "AKIA" + "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567") for _ in range(16))
    host = lambda: "mail" + str(rng.randrange(10)) + "." + "".join(rng.choice("etaoinshr") for _ in range(8)) + ".com"
    formats = CredentialFormats.learn({"access": [upper() for _ in range(300)], "hex": [_hex(rng) for _ in range(300)],
                                       "ordinary": [host() for _ in range(300)]})
    found = sum(formats.fits(make()) for make in (upper, lambda: _hex(rng)) for _ in range(200))
    wrong = sum(formats.fits(host()) for _ in range(200))
    assert found >= 380 and wrong <= 4


def test_bare_credentials_are_found_where_they_are_most_long_strings(spark):
    # All tokens and host names are made up for the test.
    rng = random.Random(3)
    token = lambda: "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(40))
    host = lambda: f"node{rng.randrange(100)}.{''.join(rng.choice('etaoinshr') for _ in range(8))}.example.com"
    texts = [f"token={token()}" for _ in range(100)] + [f"use {token()} here" for _ in range(400)] + [f"see {host()} there" for _ in range(100)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"] for r in find_credentials(df, learn_formats(df)).collect() if any(s["kind"] == "format" for s in r["spans"])}
    assert len(found & set(range(100, 500))) >= 380 and len(found & set(range(500, 600))) <= 2


def test_known_credentials_by_hand(spark):
    # Made-up credentials.
    text = "é Password : 'abc123' token=token:abcdefgh AKIA" + "A1" * 8 + " " + "0a" * 12 + " pass AKIAAAA secret=12345"
    spans, _, _ = known_credentials(text)
    assert sorted(spans) == [(2, 0, 20), (43, 1, 63), (64, 2, 88)]
    df = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    formats = learn_formats(df)
    rows = {r["doc_id"]: [(s["kind"], s["start"]) for s in r["spans"]] for r in find_credentials(df, formats).collect()}
    assert rows == {1: [("assign", 2), ("access", 43), ("hex", 64)], 2: [], 3: []}


def test_bare_credentials_in_a_few_documents(spark):
    # All strings are made up for the test.
    rng = random.Random(4)
    upper = lambda n: "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789") for _ in range(n))
    token = lambda n: "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(n))
    texts = [f"use {token(40)} here" for _ in range(5)] + [
        "see www.garden-guide24.org/spring/2021 there", "in /home/user7/notes/report-2024.txt", "from 2024-05-01T10.11.12Z on", None, "plain words"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    find = lambda rows: {r["doc_id"]: len(r["spans"]) for r in find_credentials(rows, known_formats()).collect()}
    assert find(df) == {i: int(i < 5) for i in range(10)}
    assert find(df.where("doc_id = 2")) == {2: 1}


def test_made_up_and_ordinary_strings_are_told_apart():
    rng, formats = random.Random(5), known_formats()
    assert sum(formats.fits(_hex(rng)) for _ in range(200)) >= 190
