"""Preparation jobs over the raw policy and claim feeds and the name and address sources.

All take ``(spark, data_dir)`` and read ``policy_feed``, ``claim_feed``,
``given_names``, ``surname_ranks`` and ``street_ranges`` from ``data_dir``.
Stages that the workflow persists (typed feeds, edges, per-system splits,
enrichment steps) are written under the session's work folder and the next
step continues from the stored copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import enrich, feeds, linkage, profile, quality, seed, split
from tidemark.presets import insurance as ins
from tidemark.session import run_dir
from tidemark.sources.sinks import csv_export, parquet_stage, rolling_parquet
from tidemark.sources.tables import read_table


def _typed_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.typed_policies(read_table(spark, data_dir, "policy_feed"))


def _typed_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.typed_claims(read_table(spark, data_dir, "claim_feed"))


def signed_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every typed policy row (repeats kept) with its signatures."""
    return feeds.with_policy_signatures(_typed_policies(spark, data_dir))


def normalize_policy_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return parquet_stage(_typed_policies(spark, data_dir), run_dir(spark, "typed_policies"))


def normalize_claim_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return parquet_stage(_typed_claims(spark, data_dir), run_dir(spark, "typed_claims"))


def link_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.link_eligibility(_typed_policies(spark, data_dir), _typed_claims(spark, data_dir))


def policy_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.policy_signatures(_typed_policies(spark, data_dir))


def claim_edges(spark: SparkSession, data_dir: str):
    pol, clm = _typed_policies(spark, data_dir), _typed_claims(spark, data_dir)
    return linkage.claim_policy_edges(pol, clm), pol, clm


def claim_policy_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graded claim-policy edges, written as the edge table and read back."""
    edges, _, _ = claim_edges(spark, data_dir)
    return parquet_stage(edges, run_dir(spark, "claim_policy_edges"))


def match_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    edges, pol, clm = claim_edges(spark, data_dir)
    return linkage.match_metrics(parquet_stage(linkage.linked_records(edges, pol, clm), run_dir(spark, "linked_records")))


def approx_match_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    edges, pol, clm = claim_edges(spark, data_dir)
    return linkage.approx_match_metrics(edges, pol, clm)


def claim_best_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    edges, _, _ = claim_edges(spark, data_dir)
    return linkage.claim_best_policy(edges)


def split_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.group_preserving_split(signed_policies(spark, data_dir))


def group_preserving_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 70/30 split; each system's policies are written with their signatures, rows checked conserved."""
    signed = signed_policies(spark, data_dir)
    out = run_dir(spark, "policy_split")
    labelled = parquet_stage(split.group_preserving_split(signed), f"{out}/labelled")
    for system in ins.SYSTEMS:
        parquet_stage(labelled.where(F.col("source_system") == system), f"{out}/{system.lower()}")
    quality.raise_if_failed(split.split_conservation(signed, labelled), "split conservation", "conserved")
    return labelled.select("id", "splitting_hash", "rows_count", "accumulative_rows_sum", "source_system")


def split_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.split_key_overlap(split_policies(spark, data_dir))


def check_split_conservation(spark: SparkSession, data_dir: str) -> DataFrame:
    signed = signed_policies(spark, data_dir)
    return split.split_conservation(signed, split.group_preserving_split(signed))


def series_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.series_stats(signed_policies(spark, data_dir))


def top_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.top_series(signed_policies(spark, data_dir))


def check_series_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.series_dependency(feeds.policy_signatures(_typed_policies(spark, data_dir)))


def value_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.value_frequency(_typed_policies(spark, data_dir))


def flood_zone_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.flood_zone_agreement(_typed_policies(spark, data_dir))


def rollover_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.rollover_codes(signed_policies(spark, data_dir))


def rollover_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.rollover_shapes(signed_policies(spark, data_dir))


def group_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.group_variants(signed_policies(spark, data_dir))


def variant_discrimination(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.variant_discrimination(profile.group_variants(signed_policies(spark, data_dir)))


def changed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.changed_columns(variant_discrimination(spark, data_dir))


def pattern_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.pattern_frequency(changed_columns(spark, data_dir))


def column_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_importance(variant_discrimination(spark, data_dir))


def rankable_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.rankable_columns(variant_discrimination(spark, data_dir))


def pattern_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five groups per change pattern, also written as a CSV review file."""
    sample = profile.pattern_sample(changed_columns(spark, data_dir))
    csv_export(sample, f"{run_dir(spark, 'pattern_sample')}/sample.csv")
    return sample


def csv_review_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every group with differing near-duplicates and the columns that differ, as CSV for manual review."""
    review = changed_columns(spark, data_dir).select(
        "geo_group_series", "changed_columns", "changed_columns_count", "n_variants", "pattern_count")
    return csv_export(review, f"{run_dir(spark, 'review')}/changed_columns.csv")


def near_duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variants, melt and scores staged once; summary, patterns and sample from the stored scores."""
    out = run_dir(spark, "near_duplicate_profile")
    variants = parquet_stage(profile.group_variants(signed_policies(spark, data_dir)), f"{out}/variants")
    scored = parquet_stage(profile.variant_discrimination(variants), f"{out}/scores")
    changed = parquet_stage(profile.changed_columns(scored), f"{out}/changed_columns")
    parquet_stage(profile.pattern_frequency(changed), f"{out}/pattern_frequency")
    parquet_stage(profile.column_importance(scored), f"{out}/column_importance")
    sample = profile.pattern_sample(changed)
    csv_export(sample, f"{out}/pattern_sample.csv")
    return sample


def duplicate_record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_record_ids({
        "policy": read_table(spark, data_dir, "policy_feed"),
        "claim": read_table(spark, data_dir, "claim_feed"),
    })


# ---- holders and enrichment -------------------------------------------------------------------


def code_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.code_categories(_typed_policies(spark, data_dir))


def _holder_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return signed_policies(spark, data_dir).withColumn("coverage_signal", feeds.coverage_signal())


def holder_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.holder_rollup(_holder_rows(spark, data_dir))


def holder_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.holder_signals(_holder_rows(spark, data_dir))


def classify_holder(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.classify_holder(holder_signals(spark, data_dir))


def split_single_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.split_single_multi(enrich.holder_summary(_holder_rows(spark, data_dir)))


def _demographics(spark: SparkSession, data_dir: str):
    rows = _holder_rows(spark, data_dir)
    rollup = enrich.holder_summary(rows)
    classes = enrich.classify_holder(enrich.holder_signals(rows))
    return enrich.assign_demographics(rollup, classes, enrich.split_single_multi(rollup)), rollup


def assign_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _demographics(spark, data_dir)[0]


def weighted_name_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.weighted_name_pool(read_table(spark, data_dir, "given_names"))


def surname_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.surname_thresholds(read_table(spark, data_dir, "surname_ranks"))


def address_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.address_pool(read_table(spark, data_dir, "street_ranges"))


def rolling_parquet_sink(spark: SparkSession, data_dir: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Store the address and name pools in files of limited length; one row per pool on what was stored."""
    pools = {"address": address_pool, "first_name": weighted_name_pool, "surname": surname_thresholds}
    out, reports = run_dir(spark, "pools"), []
    for name, pool in pools.items():
        stored = rolling_parquet(pool(spark, data_dir), f"{out}/{name}", rows_per_file)
        files = stored.groupBy(F.input_file_name().alias("file")).agg(F.count("*").alias("n"))
        reports.append(files.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("stored_rows"), F.count("*").alias("file_count"),
                                 F.coalesce(F.max("n"), F.lit(0)).alias("largest_file_rows")).select(F.lit(name).alias("pool"), "*"))
    return reports[0].unionByName(reports[1]).unionByName(reports[2])


def weighted_first_name(spark: SparkSession, data_dir: str) -> DataFrame:
    demo, _ = _demographics(spark, data_dir)
    return enrich.weighted_first_name(demo, read_table(spark, data_dir, "given_names"))


def weighted_surname(spark: SparkSession, data_dir: str) -> DataFrame:
    demo, _ = _demographics(spark, data_dir)
    return enrich.weighted_surname(demo, surname_thresholds(spark, data_dir))


def fallback_first_name(spark: SparkSession, data_dir: str) -> DataFrame:
    demo, _ = _demographics(spark, data_dir)
    return enrich.fallback_first_name(enrich.weighted_first_name(demo, read_table(spark, data_dir, "given_names")), demo)


def assign_address(spark: SparkSession, data_dir: str) -> DataFrame:
    demo, rollup = _demographics(spark, data_dir)
    return enrich.assign_address(demo, rollup, address_pool(spark, data_dir))


def _enrichment_steps(spark: SparkSession, data_dir: str, stage_dir: str | None = None) -> dict[str, DataFrame]:
    """The enrichment chain; with ``stage_dir`` each step is written and read back before the next."""
    def stage(df: DataFrame, name: str) -> DataFrame:
        return parquet_stage(df, f"{stage_dir}/{name}") if stage_dir else df

    rows = _holder_rows(spark, data_dir)
    rollup = stage(enrich.holder_summary(rows), "holder_summary")
    classes = stage(enrich.classify_holder(enrich.holder_signals(rows)), "holder_types")
    demo = stage(enrich.assign_demographics(rollup, classes, enrich.split_single_multi(rollup)), "demographics")
    names = stage(enrich.name_ranges(read_table(spark, data_dir, "given_names")), "name_pool")
    thresholds = stage(enrich.surname_thresholds(read_table(spark, data_dir, "surname_ranks")), "surname_thresholds")
    pool = stage(enrich.address_pool(read_table(spark, data_dir, "street_ranges")), "address_pool")
    first = stage(enrich.fallback_first_name(_first_from_ranges(demo, names), demo), "first_names")
    last = stage(enrich.weighted_surname(demo, thresholds), "last_names")
    addresses = stage(enrich.assign_address(demo, rollup, pool), "addresses")
    emails = stage(enrich.assign_email(first, last, demo, addresses), "emails")
    return {"rows": rows, "demographics": demo, "first": first, "last": last, "addresses": addresses,
            "emails": emails, "enriched": enrich.combine_enrichment(demo, first, last, addresses, emails)}


def _first_from_ranges(demo: DataFrame, ranges: DataFrame) -> DataFrame:
    from tidemark.functions.hashing import ticket
    from tidemark.operators.joins import bounded_broadcast, range_lookup

    totals = ranges.select("state", "sex", "year", "total").distinct()
    keyed = demo.select("holder_context", F.col("state_code").alias("state"), "sex",
                        F.col("birth_year").cast("bigint").alias("year"))
    with_total = keyed.join(bounded_broadcast(totals), ["state", "sex", "year"], "left").withColumn(
        "first_name_ticket", ticket("holder_context", "first_name", F.col("total")))
    picked = range_lookup(with_total, ranges, ["state", "sex", "year"], "first_name_ticket")
    return picked.select("holder_context", "first_name_ticket", F.col("value").alias("first_name"))


def assign_email(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enrichment_steps(spark, data_dir)["emails"]


def client_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole enrichment job, writing a Parquet stage after each step."""
    return _enrichment_steps(spark, data_dir, run_dir(spark, "client_enrichment"))["enriched"]


def attached_rows(spark: SparkSession, data_dir: str, stage_dir: str | None = None) -> DataFrame:
    steps = _enrichment_steps(spark, data_dir, stage_dir)
    return enrich.attach_holders(steps["rows"], steps["enriched"])


def attach_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    return attached_rows(spark, data_dir)


def extract_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.extract_holders(attached_rows(spark, data_dir))


def _seed_inputs(spark: SparkSession, data_dir: str, n: int = 10_000):
    stage_dir = run_dir(spark, "seed")
    attached = parquet_stage(attached_rows(spark, data_dir, stage_dir), f"{stage_dir}/attached")
    subset = seed.referential_subset(enrich.extract_holders(attached), n)
    return attached, subset


def referential_subset_holders(spark: SparkSession, data_dir: str, n: int = 10_000) -> DataFrame:
    return seed.referential_subset(extract_holders(spark, data_dir), n)


def extract_oracle_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    attached, subset = _seed_inputs(spark, data_dir)
    return seed.oracle_policy_headers(split_policies(spark, data_dir), signed_policies(spark, data_dir), subset)


def extract_private_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    attached, subset = _seed_inputs(spark, data_dir)
    return seed.oracle_private_clients(attached, subset)


def extract_oracle_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    attached, subset = _seed_inputs(spark, data_dir)
    headers = seed.oracle_policy_headers(split_policies(spark, data_dir), signed_policies(spark, data_dir), subset)
    edges, _, clm = claim_edges(spark, data_dir)
    return seed.oracle_claims(linkage.claim_best_policy(edges), headers, clm)


def nest_unit_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    return seed.nest_unit_properties(signed_policies(spark, data_dir).select(*[c for c, _ in feeds.fp.POLICY_COLUMNS], "holder_context"))


def shred_unit_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the child tables shredded for each system's allocated policies."""
    # Every child table reads both, so they are computed once.
    base = run_dir(spark, "unit_properties")
    nested = parquet_stage(nest_unit_properties(spark, data_dir), f"{base}/nested")
    labelled = parquet_stage(split_policies(spark, data_dir).select("id", "source_system").distinct(), f"{base}/allocated")
    parts = None
    for system in ins.SYSTEMS:
        ids = labelled.where(F.col("source_system") == system).select("id")
        for table, df in seed.shred_unit_properties(nested, ids, system).items():
            part = df.agg(F.count("*").alias("rows"), F.lit(len(df.columns)).alias("columns")).select(
                F.lit(system).alias("source_system"), F.lit(table).alias("table_name"), "rows", "columns")
            parts = part if parts is None else parts.unionByName(part)
    return parts


# Plain SQL (DuckDB dialect, tables as views under their own names) stating
# what some of the jobs above return; the test suite compares the two.

REPEATED_RECORD_IDS_SQL = """
SELECT 'policy' AS feed, id, count(*) AS occurrences FROM policy_feed WHERE id IS NOT NULL
GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'policy', NULL, count(*) FROM policy_feed WHERE id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'claim', id, count(*) FROM claim_feed WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'claim', NULL, count(*) FROM claim_feed WHERE id IS NULL HAVING count(*) > 0
"""

STATE_BY_ZONE_SQL = """
SELECT propertyState, ratedFloodZone, count(*) AS row_count
FROM policy_feed GROUP BY propertyState, ratedFloodZone
"""

ZONE_AGREEMENT_SQL = """
SELECT CASE WHEN ratedFloodZone IS NULL AND floodZoneCurrent IS NULL THEN 'BOTH MISSING'
            WHEN ratedFloodZone IS NULL THEN 'rated missing'
            WHEN floodZoneCurrent IS NULL THEN 'current missing'
            WHEN ratedFloodZone = floodZoneCurrent THEN 'EXACT MATCH'
            ELSE 'CHANGED' END AS floodZonesComparison,
       count(*) AS transaction_rows, sum(policyCount) AS units
FROM policy_feed GROUP BY 1
"""

SURNAME_THRESHOLDS_SQL = """
WITH kept AS (
    SELECT last_name, CAST(replace(replace("rank", '#', ''), ',', '') AS INTEGER) AS rank_number,
           CAST(replace(bearers, ',', '') AS BIGINT) AS bearer_count
    FROM surname_ranks WHERE regexp_full_match(replace(bearers, ',', ''), '[0-9]+')
)
SELECT last_name, rank_number, bearer_count,
       sum(bearer_count) OVER (ORDER BY rank_number, last_name ROWS UNBOUNDED PRECEDING) AS threshold
FROM kept
"""

ADDRESS_POOL_SQL = """
WITH kept AS (
    SELECT DISTINCT zip, arid, fullname, fromhn, tohn FROM street_ranges
    WHERE regexp_full_match(fromhn, '[0-9]+') AND regexp_full_match(tohn, '[0-9]+')
),
typed AS (
    SELECT zip, fullname, CAST(fromhn AS BIGINT) AS fromhn_nr, CAST(tohn AS BIGINT) AS tohn_nr,
           CAST(arid AS BIGINT) AS arid_nr
    FROM kept
)
SELECT zip, CAST(row_number() OVER (PARTITION BY zip ORDER BY arid_nr, fullname, fromhn_nr, tohn_nr) AS INTEGER)
           AS address_idx,
       fullname, fromhn_nr, tohn_nr, arid_nr, count(*) OVER (PARTITION BY zip) AS addresses_count
FROM typed
"""

NAME_POOL_SQL = """
WITH running AS (
    SELECT state, sex, "year", first_name, "count",
           sum("count") OVER (PARTITION BY state, sex, "year" ORDER BY first_name ROWS UNBOUNDED PRECEDING) AS cum
    FROM given_names
)
SELECT state, sex, "year", sum("count") AS total_count,
       list({'ssa_cum_count': cum, 'first_name': first_name} ORDER BY cum, first_name) AS name_pool
FROM running GROUP BY state, sex, "year"
"""

_TYPED_POLICY_SIGNATURE_INPUT_SQL = """
WITH typed AS (
    SELECT id, reportedZipCode, censusGeoid, CAST(occupancyType AS SMALLINT) AS occupancyType,
           rolloverTransferCode, condominiumCoverageTypeCode, mapPanelNumber, mapPanelSuffix, propertyState,
           communityName, preFIRMConstructionIndicator AS preFIRMIndicator, construction,
           CAST(foundationType AS SMALLINT) AS foundationType, policyCount, primaryResidenceIndicator,
           nonProfitIndicator, smallBusinessIndicatorBuilding, houseOfWorshipIndicator,
           CAST(try_strptime(regexp_replace(originalNBDate, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z') AS DATE)
               AS originalNBDate,
           CAST(try_strptime(regexp_replace(originalConstructionDate, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z')
               AS DATE) AS originalConstructionDate,
           CAST(try_strptime(regexp_replace(policyEffectiveDate, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z')
               AS DATE) AS policyEffectiveDate,
           CAST(try_strptime(regexp_replace(policyTerminationDate, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z')
               AS DATE) AS policyTerminationDate
    FROM policy_feed
),
signed AS (
    SELECT typed.*,
        sha256(CAST(json_object('originalConstructionDate', originalConstructionDate,
            'reportedZipCode', reportedZipCode, 'rolloverTransferCode', rolloverTransferCode,
            'originalNBDate', originalNBDate, 'occupancyType', occupancyType,
            'condominiumCoverageTypeCode', condominiumCoverageTypeCode, 'policyEffectiveDate', policyEffectiveDate,
            'policyTerminationDate', policyTerminationDate) AS VARCHAR)) AS series_signature,
        sha256(CAST(json_object('censusGeoid', censusGeoid, 'mapPanelNumber', mapPanelNumber,
            'mapPanelSuffix', mapPanelSuffix) AS VARCHAR)) AS geo_group_series,
        sha256(CAST(json_object('reportedZipCode', reportedZipCode, 'censusGeoid', censusGeoid) AS VARCHAR))
            AS splitting_hash,
        sha256(CAST(json_object('propertyState', propertyState, 'communityName', communityName,
            'originalNBDate', originalNBDate, 'preFIRMIndicator', preFIRMIndicator, 'construction', construction,
            'foundationType', foundationType, 'mapPanelNumber', mapPanelNumber,
            'mapPanelSuffix', mapPanelSuffix) AS VARCHAR)) AS holder_context,
        sha256(CAST(json_object('originalConstructionDate', originalConstructionDate,
            'reportedZipCode', reportedZipCode, 'originalNBDate', originalNBDate,
            'policyEffectiveDate', policyEffectiveDate, 'policyTerminationDate', policyTerminationDate,
            'censusGeoid', censusGeoid, 'mapPanelNumber', mapPanelNumber,
            'mapPanelSuffix', mapPanelSuffix) AS VARCHAR)) AS parent_signature
    FROM typed
)
"""

POLICY_SIGNATURES_SQL = _TYPED_POLICY_SIGNATURE_INPUT_SQL + """
SELECT DISTINCT id, series_signature, geo_group_series, splitting_hash, holder_context, parent_signature
FROM signed WHERE id IS NOT NULL
"""

SERIES_SIZE_STATS_SQL = _TYPED_POLICY_SIGNATURE_INPUT_SQL + """
, sizes AS (SELECT count(*) AS size FROM signed GROUP BY series_signature, geo_group_series)
SELECT count(*) AS groups, avg(size) AS avg_size, max(size) AS max_size FROM sizes
"""

SERIES_IN_SEVERAL_GROUPS_SQL = _TYPED_POLICY_SIGNATURE_INPUT_SQL + """
, one_per_id AS (SELECT DISTINCT id, series_signature, geo_group_series FROM signed WHERE id IS NOT NULL)
SELECT series_signature, count(DISTINCT geo_group_series) AS geo_groups, count(*) AS "rows"
FROM one_per_id GROUP BY series_signature HAVING count(DISTINCT geo_group_series) > 1
"""

TOP_SERIES_SQL = _TYPED_POLICY_SIGNATURE_INPUT_SQL + """
, sizes AS (SELECT series_signature, geo_group_series, count(*) AS size FROM signed
            GROUP BY series_signature, geo_group_series)
SELECT CAST(row_number() OVER (ORDER BY size DESC, series_signature, geo_group_series) AS INTEGER) AS "rank",
       series_signature, geo_group_series, size
FROM sizes ORDER BY size DESC, series_signature, geo_group_series LIMIT 20
"""

ROLLOVER_CODES_SQL = _TYPED_POLICY_SIGNATURE_INPUT_SQL + """
SELECT parent_signature, count(*) AS rows_count,
       count(DISTINCT coalesce(rolloverTransferCode, '__NULL__')) AS n_rollover_codes,
       list_sort(list(DISTINCT coalesce(rolloverTransferCode, '__NULL__'))) AS rollover_codes
FROM signed GROUP BY parent_signature
"""

HOLDER_SIGNALS_SQL = _TYPED_POLICY_SIGNATURE_INPUT_SQL + """
SELECT holder_context,
       coalesce(bool_or(condominiumCoverageTypeCode IN ('A', 'H', 'L')), false) AS has_condo_association_signal,
       coalesce(bool_or(nonProfitIndicator), false) AS has_non_profit_signal,
       coalesce(bool_or(smallBusinessIndicatorBuilding), false) AS has_small_business_signal,
       coalesce(bool_or(houseOfWorshipIndicator), false) AS has_religious_signal,
       count(DISTINCT reportedZipCode) FILTER (WHERE primaryResidenceIndicator) AS primary_zip_count,
       count(DISTINCT reportedZipCode) FILTER (WHERE primaryResidenceIndicator) > 2 AS primary_residence_conflict
FROM signed GROUP BY holder_context
"""

LINKABLE_RECORDS_SQL = """
WITH typed AS (
    SELECT 'policy' AS feed, id, reportedZipCode, CAST(occupancyType AS SMALLINT) AS occupancyType,
           CAST(try_strptime(regexp_replace(originalNBDate, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z') AS DATE)
               AS originalNBDate,
           preFIRMConstructionIndicator AS preFIRMIndicator,
           CAST(try_strptime(regexp_replace(policyEffectiveDate, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z') AS DATE)
               AS term_start,
           CAST(try_strptime(regexp_replace(policyTerminationDate, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z') AS DATE)
               AS term_end,
           NULL::DATE AS loss
    FROM policy_feed
    UNION ALL
    SELECT 'claim', id, reportedZipCode, CAST(occupancyType AS SMALLINT),
           CAST(try_strptime(regexp_replace(originalNBDate, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z') AS DATE),
           preFIRMIndicator, NULL::DATE, NULL::DATE,
           CAST(try_strptime(regexp_replace(dateOfLoss, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z') AS DATE)
    FROM claim_feed
),
text_of AS (
    SELECT *, list_transform([CAST(reportedZipCode AS VARCHAR), CAST(occupancyType AS VARCHAR),
                              CAST(originalNBDate AS VARCHAR), CAST(preFIRMIndicator AS VARCHAR)],
                             lambda v: lower(trim(v))) AS block
    FROM typed
)
SELECT DISTINCT feed, id FROM text_of
WHERE id IS NOT NULL
  AND list_bool_and(list_transform(block, lambda v: v IS NOT NULL AND v <> '' AND v NOT IN ('null', 'na', 'unknown')
        AND NOT regexp_full_match(v, 'currently\\s+unavailable') AND NOT regexp_full_match(v, 'not\\s+applicable')))
  AND CASE feed WHEN 'policy' THEN term_start < term_end ELSE loss IS NOT NULL END
"""

# The category names below are the feed's published code meanings, listed in code order.
CODE_CATEGORIES_SQL = """
SELECT id,
       CASE CAST(occupancyType AS INTEGER)
           WHEN 1 THEN 'SINGLE_FAMILY_RESIDENTIAL' WHEN 11 THEN 'SINGLE_FAMILY_RESIDENTIAL'
           WHEN 2 THEN 'SMALL_MULTI_UNIT_RESIDENTIAL' WHEN 12 THEN 'SMALL_MULTI_UNIT_RESIDENTIAL'
           WHEN 3 THEN 'MULTI_UNIT_RESIDENTIAL' WHEN 13 THEN 'MULTI_UNIT_RESIDENTIAL'
           WHEN 4 THEN 'NON_RESIDENTIAL' WHEN 18 THEN 'NON_RESIDENTIAL'
           WHEN 6 THEN 'NON_RESIDENTIAL_BUSINESS' WHEN 14 THEN 'RESIDENTIAL_MANUFACTURED_HOME'
           WHEN 15 THEN 'CONDO_ASSOCIATION' WHEN 16 THEN 'RESIDENTIAL_UNIT'
           WHEN 17 THEN 'NON_RESIDENTIAL_MANUFACTURED' WHEN 19 THEN 'NON_RESIDENTIAL_UNIT' END AS occupancy_category,
       CASE condominiumCoverageTypeCode
           WHEN 'N' THEN 'NON_CONDO' WHEN 'U' THEN 'UNIT_LEVEL_COVERAGE' WHEN 'A' THEN 'ASSOCIATION_COVERAGE'
           WHEN 'H' THEN 'MASTER_POLICY' WHEN 'L' THEN 'MASTER_POLICY' END AS condo_coverage_category,
       CASE WHEN condominiumCoverageTypeCode = 'N' THEN 'NON_CONDO_SIGNAL'
            WHEN condominiumCoverageTypeCode = 'U' THEN 'UNIT_LEVEL_SIGNAL'
            WHEN condominiumCoverageTypeCode IN ('A', 'H', 'L') THEN 'CONDO_ASSOCIATION_SIGNAL'
            ELSE 'UNKNOWN' END AS coverage_signal,
       list_extract(['RESIDENTIAL_MAIN', 'RESIDENTIAL_GUEST', 'AUXILIARY_STRUCTURE', 'AGRICULTURAL', 'WAREHOUSE',
                     'RECREATIONAL_STRUCTURE', 'STORAGE_STRUCTURE', 'OTHER', 'AGRICULTURAL', 'MULTI_UNIT_BUILDING',
                     'MULTI_UNIT_UNIT', 'COOPERATIVE_BUILDING', 'COOPERATIVE_UNIT', 'COMMERCIAL_BUILDING',
                     'CONDO_BUILDING', 'CONDO_UNIT', 'RELIGIOUS_BUILDING', 'MANUFACTURED_HOME', 'TRAVEL_TRAILER',
                     'TOWNHOUSE_ROWHOUSE'],
                    CASE WHEN buildingDescriptionCode BETWEEN 1 AND 20 THEN CAST(buildingDescriptionCode AS INTEGER)
                    END) AS building_category
FROM policy_feed
"""

TYPED_CLAIMS_SQL = """
SELECT id, reportedZipCode, censusGeoid, CAST(occupancyType AS SMALLINT) AS occupancyType,
       CAST(try_strptime(regexp_replace(originalNBDate, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z') AS DATE) AS originalNBDate,
       preFIRMIndicator,
       CAST(try_strptime(regexp_replace(originalConstructionDate, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z') AS DATE) AS originalConstructionDate,
       CAST(latitude AS DECIMAL(9, 1)) AS latitude, CAST(longitude AS DECIMAL(9, 1)) AS longitude,
       CAST(totalBuildingInsuranceCoverage AS DECIMAL(20, 4)) AS totalBuildingInsuranceCoverage,
       CAST(policyCount AS INTEGER) AS policyCount, ratedFloodZone, floodZoneCurrent,
       CAST(try_strptime(regexp_replace(dateOfLoss, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z') AS DATE) AS dateOfLoss,
       CAST(try_strptime(regexp_replace(openDate, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z') AS DATE) AS openDate,
       CAST(yearOfLoss AS SMALLINT) AS yearOfLoss,
       CAST(amountPaidOnBuildingClaim AS DECIMAL(20, 4)) AS amountPaidOnBuildingClaim,
       CAST(amountPaidOnContentsClaim AS DECIMAL(20, 4)) AS amountPaidOnContentsClaim,
       CAST(netBuildingPaymentAmount AS DECIMAL(20, 4)) AS netBuildingPaymentAmount,
       CAST(netContentsPaymentAmount AS DECIMAL(20, 4)) AS netContentsPaymentAmount,
       CAST(netIccPaymentAmount AS DECIMAL(20, 4)) AS netIccPaymentAmount,
       causeOfDamage, state,
       try_strptime(regexp_replace(asOfDate, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z') AS asOfDate
FROM claim_feed
"""

_SPLIT_LABELS_SQL = _TYPED_POLICY_SIGNATURE_INPUT_SQL + """
, group_sizes AS (SELECT splitting_hash, count(*) AS rows_count FROM signed GROUP BY splitting_hash),
running AS (
    SELECT splitting_hash, rows_count,
           sum(rows_count) OVER (ORDER BY splitting_hash ROWS UNBOUNDED PRECEDING) AS accumulative_rows_sum,
           sum(rows_count) OVER () AS total
    FROM group_sizes
),
labelled AS (
    SELECT s.id, s.splitting_hash, s.series_signature, s.geo_group_series, r.rows_count, r.accumulative_rows_sum,
           CASE WHEN r.accumulative_rows_sum <= 0.70 * r.total THEN 'SQLSERVER' ELSE 'ORACLE' END AS source_system
    FROM signed s JOIN running r ON s.splitting_hash = r.splitting_hash
)
"""

SPLIT_LABELS_SQL = _SPLIT_LABELS_SQL + """
SELECT id, splitting_hash, rows_count, accumulative_rows_sum, source_system FROM labelled
"""

SPLIT_OVERLAP_SQL = _SPLIT_LABELS_SQL + """
SELECT (SELECT count(*) FROM (SELECT series_signature FROM labelled GROUP BY series_signature
                              HAVING count(DISTINCT source_system) = 2)) AS overlapping_series,
       (SELECT count(*) FROM (SELECT geo_group_series FROM labelled GROUP BY geo_group_series
                              HAVING count(DISTINCT source_system) = 2)) AS overlapping_geo_groups
"""

ROLLOVER_SHAPES_SQL = _TYPED_POLICY_SIGNATURE_INPUT_SQL + """
, per_parent AS (
    SELECT parent_signature, count(*) FILTER (WHERE rolloverTransferCode = 'N') AS n_count,
           count(*) FILTER (WHERE rolloverTransferCode = 'R') AS r_count
    FROM signed GROUP BY parent_signature
),
shapes AS (
    SELECT n_count, r_count, count(*) AS parents FROM per_parent
    WHERE n_count >= 1 AND r_count >= 1 GROUP BY n_count, r_count
)
SELECT CAST(row_number() OVER (ORDER BY parents DESC, n_count, r_count) AS INTEGER) AS "rank",
       n_count, r_count, parents
FROM shapes ORDER BY parents DESC, n_count, r_count LIMIT 100
"""
