"""Data dictionary of the public policy and claim feeds, and the code lookups.

Values here must equal the published meanings of the feed's codes.
"""

from __future__ import annotations

DATE_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSX"

# Typed policy columns, in output order: (name, type). Dates are parsed from text.
POLICY_COLUMNS = (
    ("id", "string"), ("reportedZipCode", "string"), ("censusGeoid", "string"), ("occupancyType", "smallint"),
    ("originalNBDate", "date"), ("preFIRMIndicator", "boolean"), ("originalConstructionDate", "date"),
    ("latitude", "decimal(9,1)"), ("longitude", "decimal(9,1)"), ("totalBuildingInsuranceCoverage", "decimal(20,4)"),
    ("totalContentsInsuranceCoverage", "decimal(20,4)"), ("policyCount", "int"), ("ratedFloodZone", "string"),
    ("floodZoneCurrent", "string"), ("policyEffectiveDate", "date"), ("policyTerminationDate", "date"),
    ("policyCost", "decimal(20,4)"), ("totalInsurancePremiumOfThePolicy", "decimal(20,4)"),
    ("federalPolicyFee", "decimal(20,4)"), ("rolloverTransferCode", "string"), ("propertyState", "string"),
    ("reportedCity", "string"), ("communityName", "string"), ("mapPanelNumber", "string"), ("mapPanelSuffix", "string"),
    ("condominiumCoverageTypeCode", "string"), ("construction", "boolean"), ("foundationType", "smallint"),
    ("buildingDescriptionCode", "smallint"), ("primaryResidenceIndicator", "boolean"),
    ("smallBusinessIndicatorBuilding", "boolean"), ("nonProfitIndicator", "boolean"), ("houseOfWorshipIndicator", "boolean"),
    ("rateMethod", "string"), ("programTypeIndicator", "string"), ("policyTermIndicator", "smallint"),
    ("asOfDate", "timestamp"),
)
# Columns whose feed name drifted from the dictionary name.
POLICY_RENAMES = {"preFIRMConstructionIndicator": "preFIRMIndicator"}

CLAIM_COLUMNS = (
    ("id", "string"), ("reportedZipCode", "string"), ("censusGeoid", "string"), ("occupancyType", "smallint"),
    ("originalNBDate", "date"), ("preFIRMIndicator", "boolean"), ("originalConstructionDate", "date"),
    ("latitude", "decimal(9,1)"), ("longitude", "decimal(9,1)"), ("totalBuildingInsuranceCoverage", "decimal(20,4)"),
    ("policyCount", "int"), ("ratedFloodZone", "string"), ("floodZoneCurrent", "string"), ("dateOfLoss", "date"),
    ("openDate", "date"), ("yearOfLoss", "smallint"), ("amountPaidOnBuildingClaim", "decimal(20,4)"),
    ("amountPaidOnContentsClaim", "decimal(20,4)"), ("netBuildingPaymentAmount", "decimal(20,4)"),
    ("netContentsPaymentAmount", "decimal(20,4)"), ("netIccPaymentAmount", "decimal(20,4)"), ("causeOfDamage", "string"),
    ("state", "string"), ("asOfDate", "timestamp"),
)
CLAIM_RENAMES: dict[str, str] = {}

# The linkage block: claims and policies must agree exactly on these.
BLOCK_COLUMNS = ("reportedZipCode", "occupancyType", "originalNBDate", "preFIRMIndicator")

# Content signatures over typed policies, each a hash of these columns in this order.
SERIES_COLUMNS = ("originalConstructionDate", "reportedZipCode", "rolloverTransferCode", "originalNBDate",
                  "occupancyType", "condominiumCoverageTypeCode", "policyEffectiveDate", "policyTerminationDate")
GEO_GROUP_COLUMNS = ("censusGeoid", "mapPanelNumber", "mapPanelSuffix")
SPLIT_COLUMNS = ("reportedZipCode", "censusGeoid")
HOLDER_CONTEXT_COLUMNS = ("propertyState", "communityName", "originalNBDate", "preFIRMIndicator", "construction",
                          "foundationType", "mapPanelNumber", "mapPanelSuffix")
PARENT_COLUMNS = ("originalConstructionDate", "reportedZipCode", "originalNBDate", "policyEffectiveDate",
                  "policyTerminationDate", "censusGeoid", "mapPanelNumber", "mapPanelSuffix")

# Value tuples that identify a claim and a policy record in the linkage summary.
CLAIM_SIGNATURE_COLUMNS = ("dateOfLoss", "netContentsPaymentAmount", "netIccPaymentAmount", "occupancyType", "openDate",
                           "originalNBDate", "preFIRMIndicator", "reportedZipCode", "totalBuildingInsuranceCoverage")
POLICY_SIGNATURE_COLUMNS = ("federalPolicyFee", "occupancyType", "originalNBDate", "policyCost", "policyCount",
                            "policyEffectiveDate", "policyTermIndicator", "policyTerminationDate", "preFIRMIndicator",
                            "programTypeIndicator", "rateMethod", "reportedZipCode", "totalBuildingInsuranceCoverage",
                            "totalInsurancePremiumOfThePolicy")

# Compared attributes of the near-duplicate profile.
VARIANT_COLUMNS = ("ratedFloodZone", "floodZoneCurrent", "rolloverTransferCode", "policyCost",
                   "totalBuildingInsuranceCoverage", "primaryResidenceIndicator")

# Occupancy type codes and their categories.
OCCUPANCY_CATEGORIES = {
    1: "SINGLE_FAMILY_RESIDENTIAL", 11: "SINGLE_FAMILY_RESIDENTIAL",
    2: "SMALL_MULTI_UNIT_RESIDENTIAL", 12: "SMALL_MULTI_UNIT_RESIDENTIAL",
    3: "MULTI_UNIT_RESIDENTIAL", 13: "MULTI_UNIT_RESIDENTIAL",
    4: "NON_RESIDENTIAL", 18: "NON_RESIDENTIAL",
    6: "NON_RESIDENTIAL_BUSINESS",
    14: "RESIDENTIAL_MANUFACTURED_HOME",
    15: "CONDO_ASSOCIATION",
    16: "RESIDENTIAL_UNIT",
    17: "NON_RESIDENTIAL_MANUFACTURED",
    19: "NON_RESIDENTIAL_UNIT",
}

# Condominium coverage type codes and their categories.
CONDO_COVERAGE_CATEGORIES = {
    "N": "NON_CONDO", "U": "UNIT_LEVEL_COVERAGE", "A": "ASSOCIATION_COVERAGE", "H": "MASTER_POLICY", "L": "MASTER_POLICY",
}

# Condominium coverage type codes and the holder signal they carry ('UNKNOWN' otherwise).
COVERAGE_SIGNALS = {
    "N": "NON_CONDO_SIGNAL", "U": "UNIT_LEVEL_SIGNAL", "A": "CONDO_ASSOCIATION_SIGNAL",
    "H": "CONDO_ASSOCIATION_SIGNAL", "L": "CONDO_ASSOCIATION_SIGNAL",
}

# Building description codes 1 to 20 and their categories.
BUILDING_CATEGORIES = {
    1: "RESIDENTIAL_MAIN", 2: "RESIDENTIAL_GUEST", 3: "AUXILIARY_STRUCTURE", 4: "AGRICULTURAL", 5: "WAREHOUSE",
    6: "RECREATIONAL_STRUCTURE", 7: "STORAGE_STRUCTURE", 8: "OTHER", 9: "AGRICULTURAL", 10: "MULTI_UNIT_BUILDING",
    11: "MULTI_UNIT_UNIT", 12: "COOPERATIVE_BUILDING", 13: "COOPERATIVE_UNIT", 14: "COMMERCIAL_BUILDING",
    15: "CONDO_BUILDING", 16: "CONDO_UNIT", 17: "RELIGIOUS_BUILDING", 18: "MANUFACTURED_HOME", 19: "TRAVEL_TRAILER",
    20: "TOWNHOUSE_ROWHOUSE",
}
