"""Cross-system holder identity resolution.

A pair is one SQL Server and one Oracle client row whose normalized email,
name, birth year, sex and state are all present and equal. Paired holders
share the id ``EMAIL:<sha256(email)>``; every other holder keeps
``SOURCE:<system>:<context>``.

Scale notes: candidate rows are first counted per match key on each side,
and the two count tables are joined, so a popular email never expands into
all of its row pairs; the validity checks (one-to-one pairs) come out of
these counts. Per-system audits deduplicate (system, value) before joining,
so a hot value contributes at most one row per system.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import norm
from tidemark.presets import insurance as ins

MATCH_KEY = ("email_normalized", "name_n", "birth_year", "sex_n", "state_n")
HOLDER_KEY = ("source_system", "source_primary_key")


def single_rows(*aggregates: DataFrame) -> DataFrame:
    """Place several one-row global aggregates side by side in one row.

    Each input is a global ``agg`` (exactly one row), so the equi-join on a
    constant key yields one row without any data-sized product.
    """
    out = aggregates[0].withColumn("_one", F.lit(1))
    for a in aggregates[1:]:
        out = out.join(a.withColumn("_one", F.lit(1)), "_one")
    return out.drop("_one")


class IdentityError(ValueError):
    """An input or invariant of identity resolution does not hold."""


def normalized_clients(clients: DataFrame) -> DataFrame:
    """Client rows with their normalized match attributes."""
    ss = F.col("source_system") == ins.SQLSERVER
    email = norm(F.col("email"))
    return clients.select(
        "source_system", "holder_context", "source_primary_key",
        F.when(email != "", email).alias("email_normalized"),
        norm(F.when(ss, F.col("full_name")).otherwise(F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")))).alias("name_n"),
        F.col("birth_year"),
        norm(F.col("sex")).alias("sex_n"),
        norm(F.coalesce(F.col("state"), F.col("state_code"))).alias("state_n"),
    )


def _complete(df: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for c in MATCH_KEY:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def pair_counts(clients: DataFrame) -> DataFrame:
    """Per match key present on both sides: row counts and smallest holder of each side."""
    n = _complete(normalized_clients(clients))

    def side(system: str, tag: str) -> DataFrame:
        return n.where(F.col("source_system") == system).groupBy(*MATCH_KEY).agg(
            F.count("*").alias(f"{tag}_n"),
            F.min("holder_context").alias(f"{tag}_holder_context"),
            F.min("source_primary_key").alias(f"{tag}_primary_key"),
        )

    return side(ins.SQLSERVER, "sqlserver").join(side(ins.ORACLE, "oracle"), list(MATCH_KEY))


def pair_metrics(clients: DataFrame) -> DataFrame:
    """One row: candidate pairs, contexts and emails that occur in more than one pair."""
    counts = pair_counts(clients)
    n = _complete(normalized_clients(clients))
    pairs = counts.agg(F.coalesce(F.sum(F.col("sqlserver_n") * F.col("oracle_n")), F.lit(0)).alias("pairs"))
    emails = counts.groupBy("email_normalized").agg(F.sum(F.col("sqlserver_n") * F.col("oracle_n")).alias("k")) \
        .agg(F.count_if(F.col("k") > 1).alias("multi_paired_emails"))

    def contexts(system: str, other: str) -> DataFrame:
        per_row = n.where(F.col("source_system") == system).join(
            counts.select(*MATCH_KEY, F.col(f"{other}_n").alias("k")), list(MATCH_KEY)
        )
        return per_row.groupBy("holder_context").agg(F.sum("k").alias("k")).where("k > 1") \
            .agg(F.count("*").alias("m"))

    ss_ctx = contexts(ins.SQLSERVER, "oracle").withColumnRenamed("m", "ss_m")
    or_ctx = contexts(ins.ORACLE, "sqlserver").withColumnRenamed("m", "or_m")
    return single_rows(pairs, emails, ss_ctx, or_ctx).select(
        "pairs", (F.col("ss_m") + F.col("or_m")).alias("multi_paired_contexts"), "multi_paired_emails"
    )


def identity_pairs(clients: DataFrame) -> DataFrame:
    """One row per cross-system pair (valid when every match key pairs exactly one row per side)."""
    return pair_counts(clients).where((F.col("sqlserver_n") == 1) & (F.col("oracle_n") == 1)).select(
        F.col("sqlserver_holder_context"), F.col("sqlserver_primary_key"),
        F.col("oracle_holder_context"), F.col("oracle_primary_key"), "email_normalized",
    )


def near_pairs(clients: DataFrame) -> DataFrame:
    """Cross-system pairs that agree on all match attributes but one, with what that one says.

    Each row is filed once under each choice of four attributes it has values
    for, so a single equi-join finds the pairs, whichever attribute is in the way.
    """
    names = dict(zip(MATCH_KEY, ("email", "name", "birth_year", "sex", "state")))
    rows = normalized_clients(clients).withColumn("birth_year", F.col("birth_year").cast("string"))

    def filed(attribute: str) -> Column:
        others = [F.col(c) for c in MATCH_KEY if c != attribute]
        return F.struct(F.lit(names[attribute]).alias("attribute"), F.array(*others).alias("others"), F.col(attribute).alias("value"))

    def side(system: str, tag: str) -> DataFrame:
        files = F.inline(F.array(*[filed(c) for c in MATCH_KEY]))
        return rows.where(F.col("source_system") == system).select("holder_context", "source_primary_key", files).where(
            ~F.exists("others", F.isnull)).select(
            "attribute", "others", F.col("source_primary_key").alias(f"{tag}_primary_key"),
            F.col("holder_context").alias(f"{tag}_holder_context"), F.col("value").alias(f"{tag}_raw"))

    pairs = side(ins.SQLSERVER, "sqlserver").join(side(ins.ORACLE, "oracle"), ["attribute", "others"])
    values = {f"{tag}_value": F.when(F.col(f"{tag}_raw") != "", F.col(f"{tag}_raw")) for tag in ("sqlserver", "oracle")}
    missing = F.col("sqlserver_value").isNull() | F.col("oracle_value").isNull()
    return pairs.where(F.coalesce(F.col("sqlserver_raw") != F.col("oracle_raw"), F.lit(True))).withColumns(values).select(
        "sqlserver_primary_key", "oracle_primary_key", "sqlserver_holder_context", "oracle_holder_context", "attribute",
        F.when(missing, "missing").otherwise("different").alias("reason"), "sqlserver_value", "oracle_value")


def identity_links(holders: DataFrame, clients: DataFrame, pairs: DataFrame) -> DataFrame:
    """One link per holder: its normalized email and canonical identity.

    A holder gets the email identity only when it is itself one side of a
    pair; another holder that merely shares the email keeps its source id.
    """
    emails = normalized_clients(clients).select(*HOLDER_KEY, "email_normalized")
    paired = pairs.select(F.lit(ins.SQLSERVER).alias("source_system"),
                          F.col("sqlserver_primary_key").alias("source_primary_key")).unionByName(
        pairs.select(F.lit(ins.ORACLE).alias("source_system"), F.col("oracle_primary_key").alias("source_primary_key"))
    ).withColumn("_paired", F.lit(True))
    linked = holders.select("source_system", "holder_context", "source_primary_key") \
        .join(emails, list(HOLDER_KEY), "left").join(paired, list(HOLDER_KEY), "left")
    canonical = F.when(
        F.col("_paired").isNotNull(), F.concat(F.lit("EMAIL:"), F.sha2(F.col("email_normalized"), 256))
    ).otherwise(F.concat(F.lit("SOURCE:"), F.col("source_system"), F.lit(":"), F.col("holder_context")))
    return linked.select("source_system", "holder_context", "source_primary_key", "email_normalized",
                         canonical.alias("canonical_holder_id"))


def canonical_holders(links: DataFrame) -> DataFrame:
    return links.groupBy("canonical_holder_id").agg(
        F.min("email_normalized").alias("email_normalized"),
        F.count("*").alias("source_identity_count"),
        F.count_distinct("source_system").alias("source_system_count"),
    )


def identity_checks(holders: DataFrame, clients: DataFrame, links: DataFrame) -> DataFrame:
    """One row of named metrics over inputs, pairs and links, plus ``passed``."""
    h = holders.agg(F.count("*").alias("holders"))
    dup = holders.groupBy(*HOLDER_KEY).count().agg(F.count_if(F.col("count") > 1).alias("duplicate_holder_keys"))
    c = clients.agg(F.count("*").alias("clients"))
    orphans = clients.join(holders.select(*HOLDER_KEY).distinct(), list(HOLDER_KEY), "left_anti") \
        .agg(F.count("*").alias("orphan_clients"))
    pm = pair_metrics(clients)
    lk = links.agg(F.count("*").alias("links"), F.count_distinct("canonical_holder_id").alias("canonical_ids"))
    cross = links.groupBy("canonical_holder_id").agg(F.count_distinct("source_system").alias("n")) \
        .agg(F.count_if(F.col("n") == 2).alias("cross_system_ids"))
    row = single_rows(h, c, dup, orphans, pm, lk, cross)
    passed = (
        (F.col("holders") > 0) & (F.col("clients") > 0) & (F.col("duplicate_holder_keys") == 0)
        & (F.col("orphan_clients") == 0) & (F.col("multi_paired_contexts") == 0)
        & (F.col("multi_paired_emails") == 0) & (F.col("links") == F.col("holders"))
        & (F.col("canonical_ids") == F.col("holders") - F.col("pairs"))
        & (F.col("cross_system_ids") == F.col("pairs"))
    )
    return row.select(
        "holders", "clients", "duplicate_holder_keys", "orphan_clients", "pairs", "multi_paired_contexts",
        "multi_paired_emails", "links", "canonical_ids", "cross_system_ids", passed.alias("passed"),
    )


def identity_audit(links: DataFrame) -> DataFrame:
    """Per system: holders, emails, emails also seen in another system, identities spanning systems."""
    se = links.where(F.col("email_normalized").isNotNull()).select("source_system", "email_normalized").distinct()
    email_sys = se.groupBy("email_normalized").agg(F.count("*").alias("n_sys"))
    shared = se.join(email_sys, "email_normalized").groupBy("source_system").agg(
        F.count("*").alias("distinct_emails"), F.count_if(F.col("n_sys") > 1).alias("shared_emails")
    )
    si = links.select("source_system", "canonical_holder_id").distinct()
    id_sys = si.groupBy("canonical_holder_id").agg(F.count("*").alias("n_sys"))
    multi = si.join(id_sys, "canonical_holder_id").groupBy("source_system").agg(
        F.count_if(F.col("n_sys") > 1).alias("multi_system_ids")
    )
    base = links.groupBy("source_system").agg(
        F.count("*").alias("holders"), F.count("email_normalized").alias("holders_with_email")
    )
    return base.join(shared, "source_system", "left").join(multi, "source_system", "left").select(
        "source_system", "holders", "holders_with_email",
        F.coalesce("distinct_emails", F.lit(0)).alias("distinct_emails"),
        F.coalesce("shared_emails", F.lit(0)).alias("shared_emails"),
        F.coalesce("multi_system_ids", F.lit(0)).alias("multi_system_ids"),
    )


def policy_holder_link(policies: DataFrame, links: DataFrame) -> DataFrame:
    """Each current policy with the canonical holder of its per-system holder reference.

    SQL Server policies match a link's ``source_primary_key`` (the holder id),
    Oracle policies its ``holder_context``; exact text, no trimming.
    """
    ref = F.when(F.col("source_system") == ins.SQLSERVER, F.col("holder_id")).otherwise(F.col("holder_context"))
    pol = policies.select("canonical_policy_key", "source_system", ref.alias("source_holder_reference"))
    link_ref = F.when(F.col("source_system") == ins.SQLSERVER, F.col("source_primary_key")).otherwise(F.col("holder_context"))
    lk = links.select("source_system", link_ref.alias("source_holder_reference"), "canonical_holder_id")
    return pol.join(lk, ["source_system", "source_holder_reference"], "left").select(
        "canonical_policy_key", "source_system", "source_holder_reference", "canonical_holder_id"
    )


def link_coverage(link: DataFrame) -> DataFrame:
    return link.groupBy("source_system").agg(
        F.count("*").alias("policies"),
        F.count("canonical_holder_id").alias("matched"),
        (F.count("*") - F.count("canonical_holder_id")).alias("unmatched"),
        F.count_if(F.col("canonical_holder_id").startswith("EMAIL:")).alias("matched_email_ids"),
    )


def client_candidates(private_clients: DataFrame) -> DataFrame:
    """Current private clients in the shape the identity job reads."""
    return private_clients.select(
        "source_system", "holder_context", "source_primary_key", "full_name", "first_name", "last_name",
        "state", "state_code", "sex", "email", "birth_year",
    )
