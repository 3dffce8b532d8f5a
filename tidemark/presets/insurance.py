"""The two-insurer flood model: topic names, keys and Silver entity layout.

Operators take these values as parameters; this module is the one place that
knows the worked example's names.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

SQLSERVER = "SQLSERVER"
ORACLE = "ORACLE"
SYSTEMS = (SQLSERVER, ORACLE)

# Bronze labels a record SQL Server when its topic starts with this prefix, else Oracle.
SQLSERVER_SYSTEM_PREFIX = "carrier_a."
SQLSERVER_TOPIC_PREFIX = "carrier_a.underwriting.dbo."
ORACLE_TOPIC_PREFIX = "carrier_b_v2.CARRIERB."

SQLSERVER_TABLES = (
    "Holder", "PrivateClient", "Policy", "Claims", "PolicyUnit", "PolicyTerms", "Building",
    "Risks", "Property", "PropertyUsage", "PolicyRating", "PremiumFinancial",
    "HolderClassification",
)
ORACLE_TABLES = (
    "HOLDER", "PRIVATE_CLIENT", "POLICY", "CLAIM", "POLICY_CONTRACT", "POLICY_BUILDING_TECHNICAL",
    "POLICY_BUILDING_RISK", "POLICY_PROPERTY_LOCATION", "POLICY_PROPERTY_USAGE", "POLICY_RATING",
    "POLICY_PREMIUM_FINANCIAL", "POLICY_HOLDER_CLASSIFICATION",
)


def sqlserver_topic(table: str) -> str:
    return SQLSERVER_TOPIC_PREFIX + table


def oracle_topic(table: str) -> str:
    return ORACLE_TOPIC_PREFIX + table


ALL_TOPICS = tuple(sqlserver_topic(t) for t in SQLSERVER_TABLES) + tuple(
    oracle_topic(t) for t in ORACLE_TABLES
)


def key_field(system: str, table: str) -> str:
    """Name of the primary-key field of a source table."""
    if system == SQLSERVER:
        return {"Holder": "HolderId", "PrivateClient": "HolderId", "Claims": "ClaimId",
                "Risks": "RiskId"}.get(table, table + "Id")
    return {"HOLDER": "HOLDER_CONTEXT", "PRIVATE_CLIENT": "HOLDER_CONTEXT",
            "CLAIM": "CLAIM_ID"}.get(table, "POLICY_RECORD_ID")


def key_field_col(system: Column, topic: Column) -> Column:
    """:func:`key_field` as a column expression over (source_system, topic)."""
    table = F.substring_index(topic, ".", -1)
    sqlserver = (
        F.when(table.isin("Holder", "PrivateClient"), F.lit("HolderId"))
        .when(table == "Claims", F.lit("ClaimId"))
        .when(table == "Risks", F.lit("RiskId"))
        .otherwise(F.concat(table, F.lit("Id")))
    )
    oracle = (
        F.when(table.isin("HOLDER", "PRIVATE_CLIENT"), F.lit("HOLDER_CONTEXT"))
        .when(table == "CLAIM", F.lit("CLAIM_ID"))
        .otherwise(F.lit("POLICY_RECORD_ID"))
    )
    return F.when(system == SQLSERVER, sqlserver).otherwise(oracle)


def key_is_decimal_col(system: Column, key: Column) -> Column:
    """Oracle integer ids travel as Connect Decimal bytes; its holder context is plain text."""
    return (system == ORACLE) & (key != F.lit("HOLDER_CONTEXT"))


@dataclass(frozen=True)
class Extension:
    """A policy extension: a SQL Server table reached through PolicyUnit, and its Oracle twin."""

    entity: str
    sqlserver_table: str
    oracle_table: str
    unit_fk: str  # PolicyUnit column that points at the SQL Server row
    renames: dict = field(default_factory=dict)  # snake name -> canonical name

    @property
    def sqlserver_topic(self) -> str:
        return sqlserver_topic(self.sqlserver_table)

    @property
    def oracle_topic(self) -> str:
        return oracle_topic(self.oracle_table)


EXTENSIONS = (
    Extension("policy_terms", "PolicyTerms", "POLICY_CONTRACT", "PolicyTermsId"),
    Extension("building", "Building", "POLICY_BUILDING_TECHNICAL", "BuildingId"),
    Extension("risks", "Risks", "POLICY_BUILDING_RISK", "RiskId"),
    Extension("property", "Property", "POLICY_PROPERTY_LOCATION", "PropertyId"),
    Extension("property_usage", "PropertyUsage", "POLICY_PROPERTY_USAGE", "PropertyUsageId"),
    Extension("policy_rating", "PolicyRating", "POLICY_RATING", "PolicyRatingId"),
    Extension(
        "premium_financial", "PremiumFinancial", "POLICY_PREMIUM_FINANCIAL", "PremiumFinancialId",
        {"total_insurance_premium_of_the_policy": "total_policy_insurance_premium"},
    ),
    Extension(
        "holder_classification", "HolderClassification", "POLICY_HOLDER_CLASSIFICATION",
        "HolderClassificationId",
    ),
)
EXTENSION_BY_ENTITY = {e.entity: e for e in EXTENSIONS}

# Core entities: (entity, SQL Server table, Oracle table or None)
CORE_ENTITIES = (
    ("policy", "Policy", "POLICY"),
    ("claim", "Claims", "CLAIM"),
    ("holder", "Holder", "HOLDER"),
    ("private_client", "PrivateClient", "PRIVATE_CLIENT"),
    ("policy_unit", "PolicyUnit", None),
)
ENTITY_NAMES = tuple(e[0] for e in CORE_ENTITIES) + tuple(e.entity for e in EXTENSIONS)

# PolicyUnit foreign keys, in the bridge table's column order.
UNIT_FOREIGN_KEYS = (
    "PropertyId", "BuildingId", "RiskId", "PropertyUsageId", "HolderClassificationId",
    "PolicyTermsId", "PolicyRatingId", "PremiumFinancialId",
)
