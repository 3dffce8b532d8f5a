"""Jobs that build Silver entities, Gold marts, identity links and their checks.

All take ``(spark, data_dir)``. Multi-entity jobs build one current-state
DataFrame over the topics they need; each entity branch filters its own
topics, and that filter reaches the Parquet scan, so the log is read about
once in total. The periodic rebuild writes the current state once, partitioned
by topic, and derives every entity from that stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import cdc, identity, marts, portfolio, quality, silver
from tidemark.plans.cdc_jobs import (
    CLAIM_TOPICS, CLIENT_TOPICS, HOLDER_TOPICS, POLICY_TOPICS, UNIT_TOPICS, state_of,
)
from tidemark.presets import insurance as ins
from tidemark.session import run_dir
from tidemark.sources.sinks import single_file_parquet, table_replace
from tidemark.sources.tables import read_bronze, read_table

EXTENSION_TOPICS = tuple(t for e in ins.EXTENSIONS for t in (e.sqlserver_topic, e.oracle_topic))


def build_silver(state: DataFrame, inventory_rows) -> dict[str, DataFrame]:
    """All thirteen Silver entities from one current-state DataFrame."""
    units = silver.silver_policy_unit(state)
    tables = {
        "policy": silver.silver_policy(state),
        "claim": silver.silver_claim(state),
        "holder": silver.silver_holder(state),
        "private_client": silver.silver_private_client(state),
        "policy_unit": units.withColumn("source_system", F.lit(ins.SQLSERVER)),
    }
    for ext in ins.EXTENSIONS:
        tables[ext.entity] = silver.silver_extension(state, inventory_rows, ext, units)
    return tables


def silver_from_log(spark: SparkSession, data_dir: str, topics=ins.ALL_TOPICS) -> dict[str, DataFrame]:
    bronze = read_bronze(spark, data_dir, topics)
    # Only extensions are typed from their declared schemas.
    inventory_rows = cdc.schema_inventory(bronze.where(F.col("topic").isin(*EXTENSION_TOPICS))).collect()
    state = table_replace(cdc.latest_state(cdc.parse_events(bronze)), run_dir(spark, "current_state"),
                          partition_by=["topic"])
    return build_silver(state, inventory_rows)


def gold_entity_counts(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Rows by entity and system, replacing the stored mart; an empty result leaves it as it was."""
    counts = marts.entity_counts(silver_from_log(spark, data_dir))
    return table_replace(counts, out_path or f"{run_dir(spark, 'gold')}/entity_counts", refuse_empty=True)


def gold_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.gold_snapshot(gold_entity_counts(spark, data_dir))


def gold_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    state = state_of(spark, data_dir, HOLDER_TOPICS + CLIENT_TOPICS, stored=True)
    return marts.gold_clients(silver.silver_holder(state), silver.silver_private_client(state))


def _terms_and_policies(spark: SparkSession, data_dir: str, entity: str):
    ext = ins.EXTENSION_BY_ENTITY[entity]
    topics = POLICY_TOPICS + UNIT_TOPICS + (ext.sqlserver_topic, ext.oracle_topic)
    bronze = read_bronze(spark, data_dir, topics)
    inventory_rows = cdc.schema_inventory(bronze.where(F.col("topic").isin(ext.sqlserver_topic, ext.oracle_topic))).collect()
    state = table_replace(cdc.latest_state(cdc.parse_events(bronze)), run_dir(spark, "current_state"),
                          partition_by=["topic"])
    units = silver.silver_policy_unit(state)
    return silver.silver_extension(state, inventory_rows, ext, units), silver.silver_policy(state)


def gold_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    terms, policies = _terms_and_policies(spark, data_dir, "policy_terms")
    return marts.gold_contracts(terms, policies)


def gold_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    premiums, policies = _terms_and_policies(spark, data_dir, "premium_financial")
    return marts.gold_financials(premiums, policies)


def gold_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    state = state_of(spark, data_dir, CLAIM_TOPICS + POLICY_TOPICS, stored=True)
    return marts.gold_claims(silver.silver_claim(state), silver.silver_policy(state))


def claims_export(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The claim fact, written as one Parquet file under a fixed name and read back."""
    fact = marts.claims_fact(silver.silver_claim(state_of(spark, data_dir, CLAIM_TOPICS)))
    path = out_path or f"{run_dir(spark, 'claims_export')}/claims_fact.parquet"
    return single_file_parquet(fact, path)


def client_candidates_from_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    state = state_of(spark, data_dir, CLIENT_TOPICS + HOLDER_TOPICS[:1])
    return identity.client_candidates(silver.silver_private_client(state))


def integrity_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = silver_from_log(spark, data_dir)
    return quality.integrity_suite(tables["policy"], tables["claim"], {e.entity: tables[e.entity] for e in ins.EXTENSIONS})


def check_source_label(spark: SparkSession, data_dir: str, expected: str = ins.ORACLE) -> DataFrame:
    state = state_of(spark, data_dir, (ins.oracle_topic("POLICY"),))
    return quality.check_source_label(state.select(F.col("after")["SOURCE_SYSTEM"].alias("label")), "label", expected)


def check_client_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    state = state_of(spark, data_dir, CLIENT_TOPICS[:1] + HOLDER_TOPICS[:1])
    clients = silver.silver_private_client(state).where(F.col("source_system") == ins.SQLSERVER)
    return quality.check_client_constraints(clients)


def email_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    bronze = read_bronze(spark, data_dir, CLIENT_TOPICS + HOLDER_TOPICS[:1])
    events = cdc.parse_events(bronze)
    clients = silver.silver_private_client(cdc.latest_state(events))
    return quality.email_field_coverage(events.where(F.col("topic").isin(*CLIENT_TOPICS)), clients)


def silver_rebuild_cycle(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild inventory, current state, all Silver tables and the Gold marts from Bronze.

    The log is parsed and reduced once; the state is stored partitioned by
    topic, which cuts the lineage and lets each entity read only its topics.
    Every table is replaced as a whole. Returns the entity-count mart as stored.
    """
    out = out_dir or run_dir(spark, "silver_rebuild")
    bronze = read_bronze(spark, data_dir)
    inventory = table_replace(cdc.schema_inventory(bronze), f"{out}/schema_inventory")
    inventory_rows = inventory.collect()
    state = cdc.latest_state(cdc.parse_events(bronze))
    stored = table_replace(state, f"{out}/current_state", partition_by=["topic"])
    tables = {name: table_replace(df, f"{out}/silver/{name}") for name, df in build_silver(stored, inventory_rows).items()}
    gold = {
        "topic_activity": cdc.topic_activity(bronze),
        "clients": marts.gold_clients(tables["holder"], tables["private_client"]),
        "contracts": marts.gold_contracts(tables["policy_terms"], tables["policy"]),
        "claims": marts.gold_claims(tables["claim"], tables["policy"]),
        "financials": marts.gold_financials(tables["premium_financial"], tables["policy"]),
    }
    for name, mart in gold.items():
        table_replace(mart, f"{out}/gold/{name}", refuse_empty=True)
    return table_replace(marts.entity_counts(tables), f"{out}/gold/entity_counts", refuse_empty=True)


# ---- identity ---------------------------------------------------------------------------------


def _identity_inputs(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "source_holders"), read_table(spark, data_dir, "client_candidates")


def validated_pairs(holders: DataFrame, clients: DataFrame) -> DataFrame:
    """Pairs after checking that every holder and email pairs at most once."""
    m = identity.pair_metrics(clients).collect()[0]
    if m["multi_paired_contexts"] or m["multi_paired_emails"]:
        raise identity.IdentityError(f"ambiguous identity pairs: {m.asDict()}")
    return identity.identity_pairs(clients)


def resolve_identity(holders: DataFrame, clients: DataFrame) -> DataFrame:
    """Links after validating the inputs and invariants; raises without publishing on failure.

    The links are stored aside once; checks and later steps read that copy.
    """
    if holders.isEmpty() or clients.isEmpty():
        raise identity.IdentityError("identity inputs are empty")
    links = identity.identity_links(holders, clients, validated_pairs(holders, clients))
    links = table_replace(links, run_dir(holders.sparkSession, "identity_links"))
    check = identity.identity_checks(holders, clients, links).collect()[0]
    if not check["passed"]:
        raise identity.IdentityError(f"identity checks failed: {check.asDict()}")
    return links


def publish_identity(links: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write links and canonical holders, re-read them, and verify counts and key uniqueness."""
    canonical = identity.canonical_holders(links)
    stats = identity.single_rows(
        links.agg(F.count("*").alias("links")), canonical.agg(F.count("*").alias("canonical"))
    ).collect()[0]
    stored_links = table_replace(links, f"{out_dir}/holder_links")
    stored_canonical = table_replace(canonical, f"{out_dir}/canonical_holders")
    back = identity.single_rows(
        stored_links.agg(F.count("*").alias("links"),
                         F.count_distinct("source_system", "source_primary_key").alias("link_keys")),
        stored_canonical.agg(F.count("*").alias("canonical"),
                             F.count_distinct("canonical_holder_id").alias("canonical_keys")),
    ).collect()[0]
    if (back["links"], back["canonical"]) != (stats["links"], stats["canonical"]) or \
            back["link_keys"] != back["links"] or back["canonical_keys"] != back["canonical"]:
        raise identity.IdentityError(f"published identity tables do not verify: {back.asDict()}")
    return stored_links, stored_canonical


def verified_publish(spark: SparkSession, data_dir: str, publish: bool = True, out_dir: str | None = None) -> DataFrame:
    """Publish the identity tables and measure what was stored, as one row; fails if the counts differ.

    Tables published in ``out_dir`` before are replaced.
    """
    if not publish:
        raise identity.IdentityError("publishing is off")
    links = resolve_identity(*_identity_inputs(spark, data_dir))
    systems = F.count_if(F.col("source_system_count") == 2)
    wanted = identity.single_rows(links.agg(F.count("*").alias("links")), identity.canonical_holders(links).agg(
        F.count("*").alias("ids"), systems.alias("cross"))).first()
    stored_links, canonical = publish_identity(links, out_dir or run_dir(spark, "holder_identity"))
    counts = identity.single_rows(
        stored_links.agg(F.count("*").alias("stored_links"),
                         F.count_distinct("source_system", "holder_context").alias("distinct_link_keys")),
        canonical.agg(F.count("*").alias("stored_canonical_ids"), systems.alias("stored_cross_system_ids")))
    same = F.lit(True)
    for column, n in zip(("stored_links", "stored_canonical_ids", "stored_cross_system_ids"), wanted):
        same = same & (F.col(column) == n)
    row = table_replace(counts.select(
        "stored_links", "stored_canonical_ids", "stored_cross_system_ids", "distinct_link_keys",
        (same & (F.col("distinct_link_keys") == F.col("stored_links"))).alias("passed")), run_dir(spark, "publish_report"))
    if not row.first()["passed"]:
        raise identity.IdentityError(f"published identity tables do not verify: {row.first().asDict()}")
    return row


def holder_identity(spark: SparkSession, data_dir: str, publish: bool = True) -> DataFrame:
    holders, clients = _identity_inputs(spark, data_dir)
    links = resolve_identity(holders, clients)
    if not publish:
        return links
    stored_links, _ = publish_identity(links, run_dir(spark, "holder_identity"))
    return stored_links


def identity_links(spark: SparkSession, data_dir: str) -> DataFrame:
    holders, clients = _identity_inputs(spark, data_dir)
    return resolve_identity(holders, clients)


def identity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    holders, clients = _identity_inputs(spark, data_dir)
    return validated_pairs(holders, clients)


def identity_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holder pairs for manual review: the same person but for one attribute."""
    return identity.near_pairs(read_table(spark, data_dir, "client_candidates"))


def canonical_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.canonical_holders(identity_links(spark, data_dir))


def identity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.identity_audit(identity_links(spark, data_dir))


def check_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    holders, clients = _identity_inputs(spark, data_dir)
    links = identity.identity_links(holders, clients, identity.identity_pairs(clients))
    return identity.identity_checks(holders, clients, links)


def gold_duplicate_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.duplicate_matrix(identity_links(spark, data_dir))


def check_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_holders(read_table(spark, data_dir, "source_holders"))


def _policy_link(spark: SparkSession, data_dir: str):
    policies = silver.silver_policy(state_of(spark, data_dir, POLICY_TOPICS))
    return policies, identity.policy_holder_link(policies, identity_links(spark, data_dir))


def policy_holder_link(spark: SparkSession, data_dir: str, require_all_linked: bool = True, out_dir: str | None = None) -> DataFrame:
    """Policies with their canonical holder, stored beside ``coverage``, the matched and unmatched policies of each system.

    Fails if the grain changed or a policy has no holder link.
    """
    out = out_dir or run_dir(spark, "policy_holder_link")
    policies, link = _policy_link(spark, data_dir)
    link = table_replace(link, f"{out}/links")
    coverage = table_replace(identity.link_coverage(link), f"{out}/coverage").collect()
    rows, unmatched = (sum(r[c] for r in coverage) for c in ("policies", "unmatched"))
    if rows != (n := policies.count()):
        raise ValueError(f"policy-holder link has {rows} rows for {n} policies")
    if require_all_linked and unmatched:
        raise ValueError(f"{unmatched} policies have no holder link")
    return link


def policy_link_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    _, link = _policy_link(spark, data_dir)
    return identity.link_coverage(link)


def policy_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    policies, link = _policy_link(spark, data_dir)
    return marts.policy_enriched(policies, link)


def portfolio_wide_export(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """One wide row per current policy with its holder identity and all eight extensions, as one file.

    NULL, repeated and unmatched extension keys are stored as a report beside
    it; repeated ones fail the export.
    """
    tables = silver_from_log(spark, data_dir, POLICY_TOPICS + UNIT_TOPICS + tuple(
        t for e in ins.EXTENSIONS for t in (e.sqlserver_topic, e.oracle_topic)))
    link = identity.policy_holder_link(tables["policy"], identity_links(spark, data_dir))
    base = marts.policy_enriched(tables["policy"], link)
    wide, checks = marts.portfolio_wide(base, {e.entity: tables[e.entity] for e in ins.EXTENSIONS})
    out = run_dir(spark, "portfolio_export")
    refuse_repeated_keys(table_replace(checks, f"{out}/key_report"))
    return single_file_parquet(wide, out_path or f"{out}/portfolio.parquet")


def refuse_repeated_keys(report: DataFrame) -> None:
    """Fail if a policy has several rows in an extension, all but one of which a wide row would drop."""
    repeated = report.where("duplicate_keys > 0").collect()
    if repeated:
        raise ValueError(f"policies with several extension rows: {[r.asDict() for r in repeated]}")


def portfolio_export_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL, duplicated and unmatched extension keys that the wide export resolves."""
    tables = silver_from_log(spark, data_dir, POLICY_TOPICS + UNIT_TOPICS + tuple(
        t for e in ins.EXTENSIONS for t in (e.sqlserver_topic, e.oracle_topic)))
    base = tables["policy"].select("canonical_policy_key")
    _, checks = marts.portfolio_wide(base, {e.entity: tables[e.entity] for e in ins.EXTENSIONS})
    return checks


def unified_holder_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer of both insurers with live policies, their cost, claims and payouts."""
    terms = ins.EXTENSION_BY_ENTITY["policy_terms"]
    state = state_of(spark, data_dir, POLICY_TOPICS + UNIT_TOPICS + CLAIM_TOPICS + (terms.sqlserver_topic, terms.oracle_topic), stored=True)
    links = identity_links(spark, data_dir)
    policy_links = table_replace(identity.policy_holder_link(silver.silver_policy(state), links), run_dir(spark, "policy_links"))
    return portfolio.holder_portfolio(state, links, policy_links)


def loss_experience_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """What both insurers earn and pay in each flood zone."""
    extensions = [ins.EXTENSION_BY_ENTITY[name] for name in ("risks", "premium_financial")]
    own = tuple(t for e in extensions for t in (e.sqlserver_topic, e.oracle_topic))
    inventory_rows = cdc.schema_inventory(read_bronze(spark, data_dir, own)).collect()
    state = state_of(spark, data_dir, POLICY_TOPICS + UNIT_TOPICS + CLAIM_TOPICS + own, stored=True)
    units = silver.silver_policy_unit(state)
    return portfolio.zone_experience(state, *[silver.silver_extension(state, inventory_rows, e, units) for e in extensions])
