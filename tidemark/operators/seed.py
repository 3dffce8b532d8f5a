"""Seed populations for the two source databases, and nested policy-unit shapes.

A policy unit is the typed policy packed into eight themed structures; the
seed extracts split it back into one child table per structure, named for
each target database, restricted to the holders chosen for loading.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.text import snake_case
from tidemark.operators.feeds import one_per_id
from tidemark.operators.joins import bounded_broadcast
from tidemark.presets import insurance as ins

# Themed structures of a policy unit and the typed policy columns each holds.
UNIT_STRUCTS = {
    "policy_contract_context": ("policyEffectiveDate", "policyTerminationDate", "totalBuildingInsuranceCoverage",
                                "totalContentsInsuranceCoverage", "policyCount", "policyCost", "policyTermIndicator",
                                "rolloverTransferCode", "originalNBDate", "asOfDate"),
    "building_technical_properties": ("construction", "foundationType", "buildingDescriptionCode",
                                      "originalConstructionDate"),
    "building_risk_context": ("ratedFloodZone", "floodZoneCurrent", "preFIRMIndicator", "mapPanelNumber",
                              "mapPanelSuffix"),
    "property_location_context": ("reportedZipCode", "censusGeoid", "latitude", "longitude", "propertyState",
                                  "reportedCity", "communityName"),
    "property_usage": ("occupancyType", "primaryResidenceIndicator", "condominiumCoverageTypeCode"),
    "policy_rating_context": ("rateMethod", "programTypeIndicator"),
    "premium_financial_context": ("totalInsurancePremiumOfThePolicy", "federalPolicyFee"),
    "holder_classification_context": ("smallBusinessIndicatorBuilding", "nonProfitIndicator", "houseOfWorshipIndicator"),
}
# Target table of each structure in the SQL Server and Oracle models.
STRUCT_TABLES = {
    "policy_contract_context": ("PolicyTerms", "POLICY_CONTRACT"),
    "building_technical_properties": ("Building", "POLICY_BUILDING_TECHNICAL"),
    "building_risk_context": ("Risks", "POLICY_BUILDING_RISK"),
    "property_location_context": ("Property", "POLICY_PROPERTY_LOCATION"),
    "property_usage": ("PropertyUsage", "POLICY_PROPERTY_USAGE"),
    "policy_rating_context": ("PolicyRating", "POLICY_RATING"),
    "premium_financial_context": ("PremiumFinancial", "POLICY_PREMIUM_FINANCIAL"),
    "holder_classification_context": ("HolderClassification", "POLICY_HOLDER_CLASSIFICATION"),
}


def nest_unit_properties(policies: DataFrame) -> DataFrame:
    """Policy id, holder context and the eight themed structures."""
    extra = [c for c in ("holder_context",) if c in policies.columns]
    return policies.select(
        "id", *extra,
        F.struct(*[F.struct(*cols).alias(name) for name, cols in UNIT_STRUCTS.items()]).alias("unit_properties"),
    )


def flatten_unit_properties(nested: DataFrame) -> DataFrame:
    """Both structure levels expanded back to flat columns."""
    keep = [c for c in nested.columns if c != "unit_properties"]
    return nested.select(*keep, *[F.col(f"unit_properties.{name}.{c}").alias(c)
                                  for name, cols in UNIT_STRUCTS.items() for c in cols])


def pascal(name: str) -> str:
    return name[0].upper() + name[1:]


def shred_unit_properties(nested: DataFrame, policy_ids: DataFrame, system: str) -> dict[str, DataFrame]:
    """One child table per structure for loaded policies, named for the target system.

    SQL Server tables use PascalCase columns; Oracle tables upper snake case.
    """
    # The ids grow with the policies, so they are not broadcast here.
    loaded = nested.join(policy_ids.select("id").distinct(), "id", "left_semi")
    out = {}
    for name, cols in UNIT_STRUCTS.items():
        ss_table, or_table = STRUCT_TABLES[name]
        if system == ins.SQLSERVER:
            table = ss_table
            key = F.col("id").alias("policy_row_id")
            fields = [F.col(f"unit_properties.{name}.{c}").alias(pascal(c)) for c in cols]
        else:
            table = or_table
            key = F.col("id").alias("POLICY_RECORD_ID")
            fields = [F.col(f"unit_properties.{name}.{c}").alias(snake_case(c).upper()) for c in cols]
        out[table] = loaded.select(key, *fields)
    return out


def referential_subset(holders: DataFrame, n: int = 10_000) -> DataFrame:
    """The first ``n`` holders by context (byte order): the seed population.

    The top-n is a feature of the seed; each task keeps only its own first n.
    """
    order = F.col("holder_context").cast("binary")
    top = holders.orderBy(order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(order)).cast("int").alias("seed_rank"),
                      "holder_context", "holder_type")


def policy_headers(split: DataFrame, signed: DataFrame, subset: DataFrame, system: str) -> DataFrame:
    """One header row per policy allocated to ``system`` whose holder is in the seed population."""
    ids = split.where(F.col("source_system") == system).select("id").distinct()
    pol = one_per_id(signed).join(ids, "id", "left_semi").join(
        bounded_broadcast(subset.select("holder_context")), "holder_context", "left_semi")
    return pol.select(
        F.col("id").alias("policy_record_id"), "holder_context", F.lit(system).alias("source_system"),
        "splitting_hash", F.col("series_signature").alias("group_signature"), "series_signature",
        "geo_group_series", F.col("originalNBDate").alias("original_nb_date"),
    )


def oracle_policy_headers(split: DataFrame, signed: DataFrame, subset: DataFrame) -> DataFrame:
    return policy_headers(split, signed, subset, ins.ORACLE)


def sqlserver_policies(headers: DataFrame) -> DataFrame:
    """SQL Server policy rows: the headers under PascalCase names."""
    return headers.select(*[F.col(c).alias(pascal(camel(c))) for c in headers.columns])


def camel(name: str) -> str:
    head, *rest = name.split("_")
    return head + "".join(w[:1].upper() + w[1:] for w in rest)


def seed_holders(subset: DataFrame, system: str) -> DataFrame:
    """Holder rows of the seed population, named for the target system."""
    if system == ins.SQLSERVER:
        return subset.select(F.col("holder_context").alias("HolderContext"), F.col("holder_type").alias("HolderType"))
    return subset.select(F.col("holder_context").alias("HOLDER_CONTEXT"), F.col("holder_type").alias("HOLDER_TYPE"))


def sqlserver_private_clients(attached: DataFrame, subset: DataFrame) -> DataFrame:
    """SQL Server client rows of loaded PERSON holders: one full name, one row per policy row (repeats kept)."""
    rows = attached.where(F.col("holder_type") == "PERSON").join(
        bounded_broadcast(subset.select("holder_context")), "holder_context", "left_semi")
    return rows.select(
        F.col("holder_context").alias("HolderContext"),
        F.concat_ws(" ", "first_name", "last_name").alias("FullName"),
        F.col("address").alias("Address"), F.col("email").alias("Email"), F.col("sex").alias("Sex"),
        F.col("birth_year").cast("int").alias("BirthYear"), F.col("state_code").alias("State"),
    )


def oracle_private_clients(attached: DataFrame, subset: DataFrame) -> DataFrame:
    rows = attached.where(F.col("holder_type") == "PERSON").join(
        bounded_broadcast(subset.select("holder_context")), "holder_context", "left_semi")
    return rows.select(
        "holder_context", F.col("first_name").alias("ab_prenom"), F.col("last_name").alias("ab_nom"),
        F.col("address").alias("ab_address"), F.col("email").alias("ab_email"), "sex", "birth_year", "state_code",
    ).distinct()


CLAIM_LOAD_COLUMNS = ("dateOfLoss", "yearOfLoss", "amountPaidOnBuildingClaim", "amountPaidOnContentsClaim",
                      "netBuildingPaymentAmount", "netContentsPaymentAmount", "netIccPaymentAmount", "causeOfDamage")


def oracle_claims(best: DataFrame, headers: DataFrame, claims: DataFrame) -> DataFrame:
    """Claims whose chosen policy is a loaded Oracle policy, under snake-case names."""
    kept = best.join(headers.select("policy_record_id"), "policy_record_id", "left_semi")
    typed = one_per_id(claims).select(F.col("id").alias("claim_id"), *CLAIM_LOAD_COLUMNS)
    return kept.select(F.col("claim_record_id").alias("claim_id"), "policy_record_id").join(typed, "claim_id").select(
        "claim_id", "policy_record_id", *[F.col(c).alias(snake_case(c)) for c in CLAIM_LOAD_COLUMNS])


#: Child tables of a policy in both databases, and the policy columns each holds.
CHILD_TABLES = {
    ("Property", "POLICY_PROPERTY_LOCATION"): (
        "reportedCity", "reportedZipCode", "censusGeoid", "latitude", "longitude", "mapPanelNumber", "mapPanelSuffix"),
    ("HolderClassification", "POLICY_HOLDER_CLASSIFICATION"): (
        "nonProfitIndicator", "houseOfWorshipIndicator", "smallBusinessIndicatorBuilding"),
    ("PropertyUsage", "POLICY_PROPERTY_USAGE"): (
        "condominiumCoverageTypeCode", "condo_coverage_category", "coverage_signal", "occupancyType", "occupancy_category",
        "primaryResidenceIndicator"),
    ("Building", "POLICY_BUILDING_TECHNICAL"): (
        "originalConstructionDate", "buildingDescriptionCode", "building_category", "construction"),
    ("Risks", "POLICY_BUILDING_RISK"): ("ratedFloodZone", "floodZoneCurrent", "foundationType", "preFIRMIndicator"),
    ("PolicyTerms", "POLICY_CONTRACT"): (
        "policyTermIndicator", "programTypeIndicator", "policyEffectiveDate", "policyTerminationDate", "policyCount", "policyCost",
        "rolloverTransferCode", "totalBuildingInsuranceCoverage", "totalContentsInsuranceCoverage"),
    ("PolicyRating", "POLICY_RATING"): ("rateMethod",),
    ("PremiumFinancial", "POLICY_PREMIUM_FINANCIAL"): ("totalInsurancePremiumOfThePolicy", "federalPolicyFee"),
}


def _column_name(name: str, system: str) -> str:
    """``policyCost`` is ``PolicyCost`` on SQL Server and ``policy_cost`` on Oracle."""
    return "".join(map(pascal, name.split("_"))) if system == ins.SQLSERVER else snake_case(name)


def child_tables(policies: DataFrame, system: str) -> dict[str, DataFrame]:
    """The eight child tables of one system's policies, each with the policy id and its own columns."""
    own = policies.where(F.col("source_system") == system)
    name = lambda c: _column_name(c, system)
    return {tables[system != ins.SQLSERVER]: own.select(F.col("id").alias(name("policy_record_id")), *[F.col(c).alias(name(c)) for c in columns])
            for tables, columns in CHILD_TABLES.items()}


def joined_children(tables: dict[str, DataFrame], system: str) -> DataFrame:
    """One flat row per policy, from child tables named as :func:`child_tables` names them."""
    key = _column_name("policy_record_id", system)
    flat = reduce(lambda a, b: a.join(b, key), tables.values())
    columns = [c for own in CHILD_TABLES.values() for c in own]
    return flat.select(F.col(key).alias("policy_record_id"), F.lit(system).alias("source_system"),
                       *[F.col(_column_name(c, system)).alias(snake_case(c)) for c in columns])
