"""Typing, eligibility and content signatures of the raw policy and claim feeds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.hashing import stable_signature
from tidemark.functions.text import usable_value
from tidemark.presets import feeds as fp


def _utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86400 * 10**6)).cast("int"))


def parse_date_text(c: Column, fmt: str = fp.DATE_TEXT_FORMAT) -> Column:
    """Instant of text such as '2021-05-01T00:00:00.000Z'; NULL when the text does not parse."""
    return F.try_to_timestamp(c.cast("string"), F.lit(fmt))


def normalize_types(feed: DataFrame, columns: Sequence[tuple[str, str]], renames: Mapping[str, str]) -> DataFrame:
    """Cast a raw feed by its dictionary in one projection; absent columns are skipped.

    Dates parse the whole text and give the UTC date, timestamps the instant;
    unparsable text gives NULL. Numbers cast with half-up rounding; integer
    codes that do not fit give NULL instead of failing the job.
    """
    src = feed.withColumnsRenamed({k: v for k, v in renames.items() if k in feed.columns})
    out = []
    for name, typ in columns:
        if name not in src.columns:
            continue
        c = F.col(name)
        if typ == "date":
            out.append(_utc_date(parse_date_text(c)).alias(name))
        elif typ == "timestamp":
            out.append(parse_date_text(c).alias(name))
        elif typ in ("smallint", "int"):
            out.append(c.try_cast(typ).alias(name))
        elif typ.startswith("decimal"):
            out.append(c.try_cast(typ).alias(name))
        else:
            out.append(c.cast(typ).alias(name))
    return src.select(*out)


def typed_policies(policy_feed: DataFrame) -> DataFrame:
    return normalize_types(policy_feed, fp.POLICY_COLUMNS, fp.POLICY_RENAMES)


def typed_claims(claim_feed: DataFrame) -> DataFrame:
    return normalize_types(claim_feed, fp.CLAIM_COLUMNS, fp.CLAIM_RENAMES)


def one_per_id(df: DataFrame, id_col: str = "id") -> DataFrame:
    """One row per id; rows that share an id are whole copies, so any one represents them."""
    return df.dropDuplicates([id_col])


def block_usable(block: Sequence[str] = fp.BLOCK_COLUMNS) -> Column:
    cond = F.lit(True)
    for c in block:
        cond = cond & usable_value(F.col(c))
    return cond


def eligible_policies(policies: DataFrame, block: Sequence[str] = fp.BLOCK_COLUMNS) -> DataFrame:
    """Policies usable for linkage: usable block values, an id and a non-empty term."""
    return policies.where(
        block_usable(block) & F.col("id").isNotNull()
        & (F.col("policyEffectiveDate") < F.col("policyTerminationDate"))
    )


def eligible_claims(claims: DataFrame, block: Sequence[str] = fp.BLOCK_COLUMNS) -> DataFrame:
    """Claims usable for linkage: usable block values, an id and a loss date."""
    return claims.where(block_usable(block) & F.col("id").isNotNull() & F.col("dateOfLoss").isNotNull())


def link_eligibility(policies: DataFrame, claims: DataFrame) -> DataFrame:
    return (
        eligible_policies(policies).select(F.lit("policy").alias("feed"), "id")
        .unionByName(eligible_claims(claims).select(F.lit("claim").alias("feed"), "id"))
        .distinct()
    )


def with_policy_signatures(policies: DataFrame) -> DataFrame:
    """Typed policies with their series, geographic-group, split, holder and parent signatures."""
    return policies.withColumns({
        "series_signature": stable_signature(fp.SERIES_COLUMNS),
        "geo_group_series": stable_signature(fp.GEO_GROUP_COLUMNS),
        "splitting_hash": stable_signature(fp.SPLIT_COLUMNS),
        "holder_context": stable_signature(fp.HOLDER_CONTEXT_COLUMNS),
        "parent_signature": stable_signature(fp.PARENT_COLUMNS),
    })


def policy_signatures(policies: DataFrame) -> DataFrame:
    return with_policy_signatures(one_per_id(policies)).select(
        "id", "series_signature", "geo_group_series", "splitting_hash", "holder_context", "parent_signature"
    )


def _lookup(mapping: Mapping, c: Column) -> Column:
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    key_type = "string" if isinstance(next(iter(mapping)), str) else "int"
    return F.try_element_at(m, c.cast(key_type))


def coverage_signal() -> Column:
    """Holder signal of the condominium coverage code; 'UNKNOWN' when unmapped or NULL."""
    return F.coalesce(_lookup(fp.COVERAGE_SIGNALS, F.col("condominiumCoverageTypeCode")), F.lit("UNKNOWN"))


def with_code_categories(policies: DataFrame) -> DataFrame:
    """Adds named categories for occupancy, condominium coverage and building codes, and the coverage signal."""
    return policies.withColumns({
        "occupancy_category": _lookup(fp.OCCUPANCY_CATEGORIES, F.col("occupancyType")),
        "condo_coverage_category": _lookup(fp.CONDO_COVERAGE_CATEGORIES, F.col("condominiumCoverageTypeCode")),
        "coverage_signal": coverage_signal(),
        "building_category": _lookup(fp.BUILDING_CATEGORIES, F.col("buildingDescriptionCode")),
    })


def code_categories(policies: DataFrame) -> DataFrame:
    return with_code_categories(policies).select(
        "id", "occupancy_category", "condo_coverage_category", "coverage_signal", "building_category"
    )
