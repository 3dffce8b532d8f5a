"""Holder derivation and deterministic synthetic attributes.

Holders are rolled up from typed policies by their holder context; single-unit
person holders then receive an age, sex, birth year, weighted first name and
surname, a street address in their first ZIP and an email. Every draw is a
``ticket``: ``pmod(xxhash64(holder_context, salt), n)``, so the same input
gives the same output under any partitioning or run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.hashing import ticket
from tidemark.functions.text import trim_spaces
from tidemark.operators.feeds import coverage_signal
from tidemark.operators.joins import bounded_broadcast, bucketed_row_number, bucketed_running_sum, range_lookup

CTX = "holder_context"


def holder_summary(policies: DataFrame) -> DataFrame:
    """One holder per context with its counts, ZIPs, signals, state, first effective date and largest unit count.

    Every figure is a bounded aggregate, so a holder owning a large share of
    all policies stays one small row; jobs that only need the largest unit
    count read ``max_policy_count`` instead of the per-policy list.
    """
    p = policies if "coverage_signal" in policies.columns else policies.withColumn("coverage_signal", coverage_signal())
    return p.groupBy(CTX).agg(
        F.count("id").alias("policy_ids_count"),
        F.sort_array(F.collect_set("reportedZipCode")).alias("reported_zip_codes"),
        F.sort_array(F.collect_set("primaryResidenceIndicator")).alias("primary_residence_flags"),
        F.sort_array(F.collect_set("coverage_signal")).alias("coverage_signals"),
        F.min("propertyState").alias("property_state"),
        F.min("policyEffectiveDate").alias("first_policy_effective"),
        F.count_distinct("originalConstructionDate").alias("construction_dates_count"),
        F.max("policyCount").alias("max_policy_count"),
    )


def holder_rollup(policies: DataFrame) -> DataFrame:
    """The holder summary plus ``policy_counts``, every non-NULL unit count of the holder in ascending order.

    Unit counts are first counted per (holder, value) map-side and then
    expanded in order, so the shuffle carries one row per distinct value.
    The list has one element per policy by definition; workflows use
    :func:`holder_summary` where they need only its maximum.
    """
    p = policies if "coverage_signal" in policies.columns else policies.withColumn("coverage_signal", coverage_signal())
    counts = p.where(F.col("policyCount").isNotNull()).groupBy(CTX, "policyCount").agg(F.count("*").alias("_n")) \
        .groupBy(CTX).agg(F.sort_array(F.collect_list(F.struct("policyCount", "_n"))).alias("_vc"))
    expanded = counts.select(CTX, F.flatten(F.transform(
        "_vc", lambda x: F.array_repeat(x["policyCount"], x["_n"].cast("int")))).alias("policy_counts"))
    return holder_summary(p).join(expanded, CTX, "left").select(
        CTX, "policy_ids_count", "reported_zip_codes", F.size("reported_zip_codes").cast("bigint").alias("zip_count"),
        F.coalesce("policy_counts", F.array().cast("array<int>")).alias("policy_counts"),
        "primary_residence_flags", "coverage_signals", "property_state", "first_policy_effective",
        "construction_dates_count",
    )


def holder_signals(policies: DataFrame, conflict_threshold: int = 2) -> DataFrame:
    p = policies if "coverage_signal" in policies.columns else policies.withColumn("coverage_signal", coverage_signal())

    def any_true(c):
        return F.coalesce(F.bool_or(F.coalesce(c, F.lit(False))), F.lit(False))

    return p.groupBy(CTX).agg(
        any_true(F.col("coverage_signal") == "CONDO_ASSOCIATION_SIGNAL").alias("has_condo_association_signal"),
        any_true(F.col("nonProfitIndicator")).alias("has_non_profit_signal"),
        any_true(F.col("smallBusinessIndicatorBuilding")).alias("has_small_business_signal"),
        any_true(F.col("houseOfWorshipIndicator")).alias("has_religious_signal"),
        F.count_distinct(F.when(F.col("primaryResidenceIndicator"), F.col("reportedZipCode"))).alias("primary_zip_count"),
    ).withColumn("primary_residence_conflict", F.col("primary_zip_count") > conflict_threshold)


def classify_holder(signals: DataFrame) -> DataFrame:
    t = (
        F.when(F.col("has_condo_association_signal"), "CONDO_ASSOCIATION")
        .when(F.col("has_non_profit_signal"), "NON_PROFIT")
        .when(F.col("has_religious_signal"), "RELIGIOUS")
        .when(F.col("has_small_business_signal"), "SMALL_BUSINESS")
        .otherwise("PERSON")
    )
    return signals.select(CTX, t.alias("holder_type"))


def split_single_multi(rollup: DataFrame) -> DataFrame:
    """Holders with a unit count, classed single (largest count 1) or multi; takes a summary or a rollup."""
    m = F.col("max_policy_count") if "max_policy_count" in rollup.columns else F.array_max("policy_counts")
    return rollup.select(CTX, m.alias("max_policy_count")).where(F.col("max_policy_count") >= 1).withColumn(
        "unit_class", F.when(F.col("max_policy_count") == 1, "single").otherwise("multi"))


def assign_demographics(rollup: DataFrame, classes: DataFrame, units: DataFrame) -> DataFrame:
    """Single-unit PERSON holders with a deterministic age at first policy, sex and birth year."""
    pop = units.where(F.col("unit_class") == "single").select(CTX).join(
        classes.where(F.col("holder_type") == "PERSON").select(CTX), CTX)
    age = (F.lit(20) + ticket(CTX, "AGE", 61)).cast("bigint")
    return pop.join(rollup.select(CTX, "first_policy_effective", "property_state"), CTX).select(
        CTX, age.alias("age_at_first_policy"),
        F.when(ticket(CTX, "SEX", 2) == 0, "M").otherwise("F").alias("sex"),
        (F.year("first_policy_effective") - age).cast("int").alias("birth_year"),
        F.col("property_state").alias("state_code"),
    )


def weighted_name_pool(given_names: DataFrame) -> DataFrame:
    """Per (state, sex, year): total count and names with their running count in name order."""
    stratum = ["state", "sex", "year"]
    running = bucketed_running_sum(
        given_names, "count", stratum, F.substring(F.col("first_name").cast("binary"), 1, 1),
        [F.col("first_name").cast("binary")], "ssa_cum_count")
    return running.groupBy(*stratum).agg(
        F.sum("count").alias("total_count"),
        F.sort_array(F.collect_list(F.struct(F.col("ssa_cum_count").cast("bigint").alias("ssa_cum_count"),
                                             "first_name"))).alias("name_pool"),
    )


def name_ranges(given_names: DataFrame) -> DataFrame:
    """The name pool as ranges ``[lo, hi)`` of the running count, one row per name."""
    stratum = ["state", "sex", "year"]
    running = bucketed_running_sum(
        given_names, "count", stratum, F.substring(F.col("first_name").cast("binary"), 1, 1),
        [F.col("first_name").cast("binary")], "hi")
    totals = given_names.groupBy(*stratum).agg(F.sum("count").alias("total"))
    return running.join(totals, stratum).select(
        *stratum, (F.col("hi") - F.col("count")).alias("lo"), "hi", "total", F.col("first_name").alias("value"))


def weighted_first_name(demographics: DataFrame, given_names: DataFrame) -> DataFrame:
    """First name by weighted draw within the holder's (state, sex, birth year) stratum."""
    ranges = name_ranges(given_names)
    totals = ranges.select("state", "sex", "year", "total").distinct()
    keyed = demographics.select(
        CTX, F.col("state_code").alias("state"), "sex", F.col("birth_year").cast("bigint").alias("year"))
    with_total = keyed.join(bounded_broadcast(totals), ["state", "sex", "year"], "left").withColumn(
        "first_name_ticket", ticket(CTX, "first_name", F.col("total")))
    picked = range_lookup(with_total, ranges, ["state", "sex", "year"], "first_name_ticket")
    return picked.select(CTX, "first_name_ticket", F.col("value").alias("first_name"))


def surname_thresholds(surname_ranks: DataFrame) -> DataFrame:
    """Cumulative bearer thresholds in rank order; the last one is the ticket modulus."""
    bearers = F.regexp_replace("bearers", ",", "")
    kept = surname_ranks.where(bearers.rlike("^[0-9]+$")).select(
        "last_name",
        F.regexp_replace("rank", "[#,]", "").cast("int").alias("rank_number"),
        bearers.cast("bigint").alias("bearer_count"),
    )
    return bucketed_running_sum(
        kept.withColumn("_all", F.lit(1)), "bearer_count", ["_all"], F.floor(F.col("rank_number") / 1024),
        [F.col("rank_number"), F.col("last_name").cast("binary")], "threshold",
    ).select("last_name", "rank_number", "bearer_count", "threshold")


def weighted_surname(demographics: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Surname with the smallest threshold above the holder's ticket (a tie takes the next one)."""
    total = F.broadcast(thresholds.agg(F.max("threshold").alias("total")))
    ranges = thresholds.select(
        F.lit(1).alias("_all"), (F.col("threshold") - F.col("bearer_count")).alias("lo"),
        F.col("threshold").alias("hi"), F.col("last_name").alias("value")).join(total.withColumn("_all", F.lit(1)), "_all")
    keyed = demographics.select(CTX, F.lit(1).alias("_all")).join(total.withColumn("_all", F.lit(1)), "_all") \
        .withColumn("last_name_ticket", ticket(CTX, "last_name", F.col("total")))
    picked = range_lookup(keyed, ranges, ["_all"], "last_name_ticket", how="left")
    return picked.select(CTX, "last_name_ticket", F.col("value").alias("last_name"))


def fallback_first_name(first_names: DataFrame, demographics: DataFrame) -> DataFrame:
    d = first_names.join(demographics.select(CTX, "state_code", "birth_year"), CTX, "left")
    filled = F.concat(F.lit("John"), F.col("state_code"), F.col("birth_year").cast("string"))
    return d.select(CTX, F.coalesce("first_name", filled).alias("first_name"),
                    F.col("first_name").isNull().alias("was_filled"))


def address_pool(street_ranges: DataFrame, bucket_width: int = 1 << 16) -> DataFrame:
    """Usable street ranges per ZIP, numbered from 1 by (range id, street, from, to).

    Numbering is bucketed by range-id intervals, so a hot ZIP spreads over tasks.
    """
    digits = "^[0-9]+$"
    kept = street_ranges.where(F.col("fromhn").rlike(digits) & F.col("tohn").rlike(digits)) \
        .select("zip", "arid", "fullname", "fromhn", "tohn").distinct().select(
            "zip", "fullname",
            F.col("fromhn").try_cast("bigint").alias("fromhn_nr"),
            F.col("tohn").try_cast("bigint").alias("tohn_nr"),
            F.col("arid").try_cast("bigint").alias("arid_nr"))
    numbered = bucketed_row_number(
        kept, ["zip"], F.floor(F.col("arid_nr") / bucket_width),
        [F.col("arid_nr"), F.col("fullname").cast("binary"), F.col("fromhn_nr"), F.col("tohn_nr")], "address_idx")
    counts = kept.groupBy("zip").agg(F.count("*").alias("addresses_count"))
    return numbered.join(counts, "zip").select(
        "zip", F.col("address_idx").cast("int"), "fullname", "fromhn_nr", "tohn_nr", "arid_nr", "addresses_count")


def assign_address(demographics: DataFrame, rollup: DataFrame, pool: DataFrame) -> DataFrame:
    """A street in the holder's first ZIP and a house number inside that street's bounds."""
    zips = demographics.select(CTX).join(rollup.select(CTX, F.try_element_at("reported_zip_codes", F.lit(1)).alias("zip_code")), CTX)
    counts = pool.select(F.col("zip").alias("zip_code"), "addresses_count").distinct()
    with_idx = zips.join(bounded_broadcast(counts), "zip_code", "left").withColumn(
        "street_idx", F.lit(1) + ticket(CTX, "STREET", F.col("addresses_count")))
    streets = pool.select(F.col("zip").alias("zip_code"), F.col("address_idx").cast("bigint").alias("street_idx"),
                          F.col("fullname").alias("street"), "fromhn_nr", "tohn_nr")
    joined = with_idx.join(streets, ["zip_code", "street_idx"], "left")
    lower = F.least("fromhn_nr", "tohn_nr")
    upper = F.greatest("fromhn_nr", "tohn_nr")
    house = lower + ticket(CTX, "HOUSE", upper - lower + F.lit(1))
    return joined.select(CTX, "zip_code", "street_idx", "street", house.alias("house_number")).withColumn(
        "address", F.concat_ws(" ", F.col("house_number").cast("string"), F.col("street")))


def assign_email(first: DataFrame, last: DataFrame, demographics: DataFrame, addresses: DataFrame) -> DataFrame:
    j = demographics.select(CTX, "state_code").join(first.select(CTX, "first_name"), CTX, "left") \
        .join(last.select(CTX, "last_name"), CTX, "left").join(addresses.select(CTX, "house_number"), CTX, "left")
    email = F.concat(F.lower("first_name"), F.lit("."), F.lower("last_name"), F.lit("@"), F.lower("state_code"),
                     F.col("house_number").cast("string"), F.lit(".info"))
    return j.select(CTX, email.alias("email"))


def combine_enrichment(demographics: DataFrame, first: DataFrame, last: DataFrame, addresses: DataFrame,
                       emails: DataFrame) -> DataFrame:
    return (
        demographics.select(CTX, "sex", "birth_year", "state_code")
        .join(first.select(CTX, "first_name"), CTX, "left")
        .join(last.select(CTX, "last_name"), CTX, "left")
        .join(addresses.select(CTX, "zip_code", "address"), CTX, "left")
        .join(emails, CTX, "left")
        .select(CTX, F.lit("PERSON").alias("holder_type"), "sex", "birth_year", "state_code", "first_name",
                "last_name", "zip_code", "address", "email")
    )


def attach_holders(policies: DataFrame, enriched: DataFrame) -> DataFrame:
    attrs = ["holder_type", "first_name", "last_name", "address", "email", "sex", "birth_year", "state_code"]
    return policies.select("id", CTX).join(enriched.select(CTX, *attrs), CTX, "left").select("id", CTX, *attrs)


def extract_holders(attached: DataFrame) -> DataFrame:
    """Loadable holders: distinct (context, type); persons need non-blank names and address."""
    def present(c):
        return F.col(c).isNotNull() & (trim_spaces(F.col(c)) != "")

    person_ok = present("first_name") & present("last_name") & present("address")
    return attached.where(
        F.col(CTX).isNotNull() & F.col("holder_type").isNotNull()
        & ((F.col("holder_type") != "PERSON") | person_ok)
    ).select(CTX, "holder_type").distinct()
