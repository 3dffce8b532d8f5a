import re

from tidemark.llm.url_rules import judge_urls

RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "b.example.org", "/es"), ("allow", "com", "/fr/"), ("block", "x.com", "")]
URLS = [None, "", "example.org/es/", "http://example.org/es/1?q=/", "HTTP://A.B.Example.ORG/es/x", "http://b.example.org/es", "http://org/", "http://org",
        "https://x.com", "https://ax.com/fr/#a", "http://a://x.com/fr/", "ftp://x.com?u=http://org/", "http://é.com/fr/é", "http://a\nb.org/x\ny"]


def _by_hand(url):
    m = re.match(r"(?s)(.*?)://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[2]), m[3]) if m else ("", "")
    fit = [r for r in RULES if (host == r[1] or host.endswith("." + r[1])) and path.startswith(r[2])]
    best = max(fit, key=lambda r: len(r[1] + r[2]), default=None)
    return host, path, best and best[1] + best[2], best[0] if best else "allow"


def test_verdicts_match_a_reading_rule_by_rule(spark):
    rows = [(i, u, "x") for i, u in enumerate(URLS)] * 2
    df = spark.createDataFrame(rows, "page_id long, url string, host string")
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    got = sorted(tuple(r) for r in judge_urls(df, rules, "page_id").collect() for r in [[r["page_id"], r["host"], r["path"], r["rule"] or "", r["verdict"]]])
    assert got == sorted((i, h, p, r or "", v) for i, u, _ in rows for h, p, r, v in [_by_hand(u)])
    assert {r["verdict"] for r in judge_urls(df, rules.limit(0), "page_id", default="block").collect()} == {"block"}
