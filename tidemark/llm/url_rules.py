"""Allow and block rules for URLs, matched by equality on hashes.

A rule names a host and the beginning of a path; it fits that host and all its
subdomains. Each URL is expanded into the pairs of host suffix and path
beginning that have the shape of some rule. They meet the rules on 32 bits of
a SHA-256 digest, then the whole digest is compared. Of the rules that fit, the
longest decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rules of the page filter: verdict, host, beginning of the path.
PAGE_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Copies of the rules that share the URLs of a frequent host among tasks.
SHARES = 16


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to a query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\0"), path), 256)


def judge_urls(df: DataFrame, rules: DataFrame, key: str, url: str = "url", default: str = "allow") -> DataFrame:
    """``key``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``df``.

    ``rules`` has the columns ``verdict``, ``host`` and ``path``. The rule with
    the most characters decides; of equally long ones that with the longer
    host, then ``block`` before ``allow``. Without a fitting rule ``rule`` is
    null and ``verdict`` is ``default``. Null URLs and those without ``://``
    have empty hosts and paths. Repeated rows stay repeated.
    """
    labels = F.size(F.split("host", r"\."))
    ruled = rules.where(F.col("host").isNotNull() & F.col("path").isNotNull()).select(
        F.col("verdict").alias("said"), F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"),
        _digest(F.col("host"), F.col("path")).alias("rule_digest"),
        F.struct(labels.alias("labels"), F.length("path").alias("letters")).alias("shape"))
    # Hosts have at most 127 labels and URLs are short, so the shapes are few however long the list of rules is.
    shapes = [r["shape"] for r in ruled.select("shape").distinct().collect()]
    wanted = F.array(*[F.struct(F.lit(s["labels"]).alias("labels"), F.lit(s["letters"]).alias("letters")) for s in shapes]
                     or [F.struct(F.lit(0).alias("labels"), F.lit(0).alias("letters"))])
    rows = (df.select(F.col(key).alias("key"), F.col(url).alias("url"))
            .groupBy("key", "url").agg(F.count("*").alias("times"))
            .select("key", "times", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")))
    fitting = F.filter(wanted, lambda s: (s["labels"] <= labels) & (s["letters"] <= F.length("path")))
    digests = F.transform(fitting, lambda s: _digest(
        F.call_function("substring_index", F.col("host"), F.lit("."), -s["labels"]), F.substring(F.col("path"), F.lit(1), s["letters"])))
    expanded = (rows.withColumn("digest", F.explode_outer(digests))
                .withColumn("share", F.pmod(F.xxhash64("key", "host", "path"), F.lit(SHARES)))
                .withColumn("short", F.substring("digest", 1, 8)))
    shared = (ruled.drop("shape").withColumn("rule_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
              .withColumn("rule_short", F.substring("rule_digest", 1, 8)))
    met = expanded.join(shared, (F.col("short") == F.col("rule_short")) & (F.col("share") == F.col("rule_share"))
                        & (F.col("digest") == F.col("rule_digest")), "left")
    strength = F.when(F.col("rule").isNotNull(), F.struct(
        F.length("rule").alias("length"), "host_length", F.col("said") != "allow", "rule", "said"))
    best = met.groupBy("key", "host", "path", "times").agg(F.max(strength).alias("best"))
    return best.select(
        F.col("key").alias(key), "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.said", F.lit(default)).alias("verdict"), F.explode(F.array_repeat(F.lit(1), F.col("times").cast("int"))).alias("copy"),
    ).drop("copy")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    rules = spark.range(1).select(F.inline(F.array(*[
        F.struct(*[F.lit(v).alias(n) for n, v in zip(("verdict", "host", "path"), rule)]) for rule in PAGE_RULES])))
    return judge_urls(pages, rules, "page_id")
