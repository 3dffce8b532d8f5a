"""Data-quality checks that return their findings as DataFrames.

Each check returns violations or metrics instead of printing; :func:`raise_if_failed`
is the thin wrapper for jobs that must stop on a failure. Checks are written
as grouped counts (partial aggregation before every shuffle) and joins of
per-key counts, never as per-row loops.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import trim_spaces


def raise_if_failed(report: DataFrame, what: str, passed_col: str = "passed") -> DataFrame:
    """Collect a (small) check report and raise if any row did not pass."""
    rows = report.collect()
    bad = [r.asDict() for r in rows if not r[passed_col]]
    if bad:
        raise ValueError(f"{what} failed: {bad[:5]}")
    return report


def check_unique(df: DataFrame, keys: Sequence[str], reject_null: bool = True) -> DataFrame:
    """Keys occurring more than once, and (optionally) rows with a NULL key part."""
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    counts = df.groupBy(*keys).agg(F.count("*").alias("occurrences"))
    dup = counts.where(F.col("occurrences") > 1)
    return dup.unionByName(counts.where(cond)).distinct() if reject_null else dup


def check_dependency(df: DataFrame, determinant: Sequence[str], dependent: str) -> DataFrame:
    """Determinant values that map to more than one dependent value."""
    return df.groupBy(*determinant).agg(
        F.count_distinct(dependent).alias("dependent_values"), F.count("*").alias("rows")
    ).where(F.col("dependent_values") > 1)


def integrity_suite(policies: DataFrame, claims: DataFrame, extensions: Mapping[str, DataFrame]) -> DataFrame:
    """All Silver referential checks: (check_name, actual, expected, status), every check run.

    One grouping by policy key counts the rows that each table has of it, and
    all checks but that of repeated claims follow from these counts. So no table
    is joined, and a key with many rows is counted before it is shuffled.
    """
    tables = {"policy": policies, "claim": claims, **extensions}
    tagged = [df.select("canonical_policy_key", F.lit(name).alias("table")) for name, df in tables.items()]
    counts = reduce(DataFrame.unionByName, tagged).groupBy("canonical_policy_key").agg(
        *[F.count_if(F.col("table") == name).alias(name) for name in tables])
    no_key, is_policy = F.col("canonical_policy_key").isNull(), F.col("policy") > 0
    checks = {}
    for entity in extensions:
        n = F.col(entity)
        checks |= {
            f"{entity}_null_key": F.sum(F.when(no_key, n)),
            f"{entity}_duplicate_key": F.count_if(~no_key & (n > 1)),
            f"{entity}_orphan_key": F.count_if(~no_key & (n > 0) & ~is_policy),
            f"{entity}_uncovered_policy": F.count_if(is_policy & (no_key | (n == 0))),
        }
    checks["claim_orphan"] = F.sum(F.when(no_key | ~is_policy, F.col("claim")))
    found = counts.agg(*[F.coalesce(c, F.lit(0)).alias(name) for name, c in checks.items()]).select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.col(name).alias("actual")) for name in checks])).alias("c")).select("c.*")
    repeated = claims.groupBy("canonical_claim_key").count().agg(F.count_if(F.col("count") > 1).alias("actual")) \
        .select(F.lit("claim_duplicate_key").alias("check_name"), "actual")
    return found.unionByName(repeated).select(
        "check_name", F.col("actual").cast("bigint"), F.lit(0).cast("bigint").alias("expected"),
        F.when(F.col("actual") == 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
    )


def check_source_label(rows: DataFrame, label_col: str, expected: str) -> DataFrame:
    """Rows whose label is NULL or not exactly ``expected`` (case and spaces matter)."""
    return rows.agg(
        F.count("*").alias("rows"),
        F.count_if(~F.col(label_col).eqNullSafe(F.lit(expected))).alias("mismatched"),
    ).withColumn("passed", F.col("mismatched") == 0)


CLIENT_RULES = (
    "context_valid", "context_unique", "state_not_blank", "full_name_length", "email_length",
    "address_length", "state_length", "sex_value", "birth_year_range",
)


def check_client_constraints(clients: DataFrame) -> DataFrame:
    """Violations per target-database rule; NULL passes every optional rule."""
    ctx_counts = clients.where(F.col("holder_context").isNotNull()).groupBy("holder_context").agg(F.count("*").alias("_n"))
    c = clients.join(ctx_counts, "holder_context", "left")
    rules = {
        "context_valid": F.col("holder_context").isNull() | (F.length("holder_context") != 64),
        "context_unique": F.col("_n") > 1,
        "state_not_blank": F.col("state").isNull() | (F.trim(F.col("state")) == ""),
        "full_name_length": F.length("full_name") > 150,
        "email_length": F.length("email") > 254,
        "address_length": F.length("address") > 255,
        "state_length": F.length("state") > 12,
        "sex_value": F.col("sex").isNotNull() & ~F.col("sex").isin("F", "M"),
        "birth_year_range": (F.col("birth_year") < 0) | (F.col("birth_year") > 9999),
    }
    agg = c.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules.items()])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("rule"), F.col(n).cast("bigint").alias("violations")) for n in CLIENT_RULES
    ])).alias("r")).select("r.*").withColumn("passed", F.col("violations") == 0)


def check_holders(holders: DataFrame) -> DataFrame:
    return holders.agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("holder_context").isNull()).alias("null_context"),
        F.count_if(F.col("holder_type").isNull()).alias("null_type"),
        F.count_if(F.col("holder_context").isNotNull() & (F.length("holder_context") != 64)).alias("bad_context_length"),
    ).withColumn(
        "passed",
        (F.col("rows") > 0) & (F.col("null_context") == 0) & (F.col("null_type") == 0) & (F.col("bad_context_length") == 0),
    )


def email_field_coverage(events: DataFrame, clients: DataFrame) -> DataFrame:
    """Email presence per (topic, op) in raw events and its fill count in the Silver client table."""
    ev = events.dropDuplicates(["topic", "partition", "offset"])
    per_op = ev.groupBy("source_system", "topic", "op").agg(
        F.count("*").alias("events"),
        F.count(F.col("after")["Email"]).alias("with_email"),
        F.count(F.col("after")["AB_EMAIL"]).alias("with_ab_email"),
        F.count(F.col("after")["AP_EMAIL"]).alias("with_ap_email"),
    )
    silver = clients.groupBy("source_system").agg(
        F.count("*").alias("silver_rows"), F.count("email").alias("silver_with_email")
    )
    return per_op.join(silver, "source_system", "left").select(
        "topic", "op", "events", "with_email", "with_ab_email", "with_ap_email",
        F.coalesce("silver_rows", F.lit(0)).alias("silver_rows"),
        F.coalesce("silver_with_email", F.lit(0)).alias("silver_with_email"),
    )


def duplicate_record_ids(feeds: Mapping[str, DataFrame], id_col: str = "id") -> DataFrame:
    """Per feed: ids occurring more than once, plus a NULL-id row when any id is missing."""
    out = None
    for feed, df in feeds.items():
        counts = df.groupBy(id_col).agg(F.count("*").alias("occurrences"))
        part = counts.where((F.col("occurrences") > 1) | F.col(id_col).isNull()).select(
            F.lit(feed).alias("feed"), F.col(id_col).alias("id"), "occurrences"
        )
        out = part if out is None else out.unionByName(part)
    return out


def blank_or_null(c) -> object:
    return c.isNull() | (trim_spaces(c) == "")
