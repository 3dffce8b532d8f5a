"""Claim-to-policy linkage: exact block plus loss inside the policy term, graded pairs.

Claims carry no policy key, so candidates come from an equi-join on the
block columns with ``effectiveDate <= loss < terminationDate``. A bare range
condition would plan a nested-loop join; instead both sides also carry a time
bucket: a claim its loss bucket, a policy every bucket its term touches. The
join is then an equi-join on (block, bucket) that splits a hot block across
buckets, and each qualifying pair meets in exactly one bucket (the claim's),
so no deduplication is needed. AQE's skew handling splits what remains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.hashing import stable_signature
from tidemark.operators.feeds import eligible_claims, eligible_policies, one_per_id
from tidemark.operators.identity import single_rows
from tidemark.presets import feeds as fp

MATCH_RULE = "exact_block_and_valid_policy_term"


def _bucket(d, width_days: int):
    return F.floor(F.unix_date(d) / F.lit(width_days)).cast("bigint")


def candidate_pairs(policies: DataFrame, claims: DataFrame, width_days: int = 365, closed: bool = False) -> DataFrame:
    """Distinct (claim, policy) pairs with equal block and the loss inside the term.

    Inputs are typed feeds; each is reduced to one eligible row per id first.
    ``closed`` makes the termination day itself match.
    """
    block = list(fp.BLOCK_COLUMNS)
    pol = one_per_id(eligible_policies(policies))
    clm = one_per_id(eligible_claims(claims))
    last_day = F.date_sub("policyTerminationDate", 0 if closed else 1)
    p = pol.select(
        *block, F.col("id").alias("policy_record_id"), "policyEffectiveDate", "policyTerminationDate",
        F.col("originalConstructionDate").alias("p_construction"),
        F.col("totalBuildingInsuranceCoverage").alias("p_coverage"),
        F.col("latitude").alias("p_lat"), F.col("longitude").alias("p_lon"),
        F.explode(F.sequence(_bucket(F.col("policyEffectiveDate"), width_days), _bucket(last_day, width_days))).alias("_bucket"),
    )
    c = clm.select(
        *block, F.col("id").alias("claim_record_id"), "dateOfLoss",
        F.col("originalConstructionDate").alias("c_construction"),
        F.col("totalBuildingInsuranceCoverage").alias("c_coverage"),
        F.col("latitude").alias("c_lat"), F.col("longitude").alias("c_lon"),
        _bucket(F.col("dateOfLoss"), width_days).alias("_bucket"),
    )
    upper = (F.col("dateOfLoss") <= F.col("policyTerminationDate")) if closed else (F.col("dateOfLoss") < F.col("policyTerminationDate"))
    return c.join(p, block + ["_bucket"]).where((F.col("policyEffectiveDate") <= F.col("dateOfLoss")) & upper).drop("_bucket")


def grade_pairs(pairs: DataFrame) -> DataFrame:
    """Grades construction date, coverage and coordinates, and adds the block and pair keys."""
    cc, pc = F.col("c_construction"), F.col("p_construction")
    construction = (
        F.when(cc.isNull() & pc.isNull(), "date_missing_in_both")
        .when(cc.isNull(), "date_missing_in_claim")
        .when(pc.isNull(), "date_missing_in_policy")
        .when(cc == pc, "equal").otherwise("different")
    )
    cv, pv = F.col("c_coverage"), F.col("p_coverage")
    coverage = F.when(cv.isNotNull() & pv.isNotNull() & (cv == pv), "equal") \
        .when(cv.isNull() | pv.isNull(), "missing").otherwise("different")
    coords = [F.col(x) for x in ("c_lat", "p_lat", "c_lon", "p_lon")]
    any_null = coords[0].isNull() | coords[1].isNull() | coords[2].isNull() | coords[3].isNull()
    coordinates = F.when(~any_null & (coords[0] == coords[1]) & (coords[2] == coords[3]), "equal") \
        .when(any_null, "missing").otherwise("different")
    return pairs.select(
        "claim_record_id", "policy_record_id", "dateOfLoss", "policyEffectiveDate", "policyTerminationDate",
        construction.alias("construction_date_status"),
        coverage.alias("coverage_status"),
        coordinates.alias("coordinates_status"),
        stable_signature(list(fp.BLOCK_COLUMNS)).alias("candidate_key"),
        stable_signature(["claim_record_id", "policy_record_id"]).alias("pair_key"),
        F.lit(MATCH_RULE).alias("match_rule"),
    )


def claim_policy_edges(policies: DataFrame, claims: DataFrame, width_days: int = 365) -> DataFrame:
    return grade_pairs(candidate_pairs(policies, claims, width_days))


def linked_records(edges: DataFrame, policies: DataFrame, claims: DataFrame) -> DataFrame:
    clm = one_per_id(claims).select(
        F.col("id").alias("claim_record_id"), F.struct(*fp.CLAIM_SIGNATURE_COLUMNS).alias("claim_sig"))
    pol = one_per_id(policies).select(
        F.col("id").alias("policy_record_id"), F.struct(*fp.POLICY_SIGNATURE_COLUMNS).alias("policy_sig"))
    return edges.join(clm, "claim_record_id").join(pol, "policy_record_id")


def match_metrics(e: DataFrame) -> DataFrame:
    """One row: pairs and exact distinct claims, policies, record signatures and blocks of :func:`linked_records`.

    Each distinct count is its own partially aggregated distinct, rather than
    one aggregate whose distinct counts would multiply every row. So ``e`` is
    read six times and should be a stored table.
    """
    def distinct(col: str, name: str) -> DataFrame:
        return e.select(col).distinct().agg(F.count("*").alias(name))

    return single_rows(
        e.agg(F.count("*").alias("pairs")),
        distinct("claim_record_id", "distinct_claims"),
        distinct("policy_record_id", "distinct_policies"),
        distinct("claim_sig", "distinct_claim_signatures"),
        distinct("policy_sig", "distinct_policy_signatures"),
        distinct("candidate_key", "distinct_blocks"),
    )


def approx_match_metrics(edges: DataFrame, policies: DataFrame, claims: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact pair count and HyperLogLog++ estimates of the distinct counts, in one pass."""
    e = linked_records(edges, policies, claims)
    return e.agg(
        F.count("*").alias("pairs"),
        F.approx_count_distinct("claim_record_id", rsd).cast("double").alias("approx_claims"),
        F.approx_count_distinct("policy_record_id", rsd).cast("double").alias("approx_policies"),
        F.approx_count_distinct(F.to_json("claim_sig"), rsd).cast("double").alias("approx_claim_signatures"),
        F.approx_count_distinct(F.to_json("policy_sig"), rsd).cast("double").alias("approx_policy_signatures"),
        F.approx_count_distinct("candidate_key", rsd).cast("double").alias("approx_blocks"),
    )


def claim_best_policy(edges: DataFrame) -> DataFrame:
    """Per claim, the candidate with the most 'equal' grades, ties to the smallest policy id.

    ``min_by`` over (-grades, id) is a partial aggregation, so a claim with
    very many candidates is reduced inside each map task.
    """
    grades = sum(F.when(F.col(c) == "equal", 1).otherwise(0)
                 for c in ("construction_date_status", "coverage_status", "coordinates_status"))
    g = edges.withColumn("equal_grades", grades.cast("int"))
    return g.groupBy("claim_record_id").agg(
        F.min_by(F.struct("policy_record_id", "equal_grades"),
                 F.struct(-F.col("equal_grades"), F.col("policy_record_id").cast("binary"))).alias("best"),
        F.count("*").alias("candidates"),
    ).select("claim_record_id", "best.policy_record_id", "best.equal_grades", "candidates")
