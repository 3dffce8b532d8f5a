"""Near-duplicate profiling of policies within geographic groups.

Variants are distinct value tuples of compared columns inside a group. Their
values are melted to one row per column and scored by how much each value
sets its variant apart. Group-level counts are computed with grouped
aggregates joined back on their keys (not with windows partitioned by group),
so one very large group is combined map-side rather than held in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.hashing import stable_signature
from tidemark.presets import feeds as fp

GROUP = "geo_group_series"


def value_frequency(df: DataFrame, columns: Sequence[str] = ("propertyState", "ratedFloodZone")) -> DataFrame:
    """Rows per combination of values (NULL is its own value)."""
    return df.groupBy(*columns).agg(F.count("*").alias("row_count"))


def flood_zone_agreement(df: DataFrame, rated: str = "ratedFloodZone", current: str = "floodZoneCurrent",
                         units: str = "policyCount") -> DataFrame:
    r, c = F.col(rated), F.col(current)
    bucket = (
        F.when(r.isNotNull() & c.isNotNull() & (r == c), "EXACT MATCH")
        .when(r.isNotNull() & c.isNotNull(), "CHANGED")
        .when(r.isNull() & c.isNull(), "BOTH MISSING")
        .when(r.isNull(), "rated missing")
        .otherwise("current missing")
    )
    return df.groupBy(bucket.alias("floodZonesComparison")).agg(
        F.count("*").alias("transaction_rows"), F.sum(units).cast("bigint").alias("units")
    )


def _code(col: str = "rolloverTransferCode"):
    return F.coalesce(F.col(col), F.lit("__NULL__"))


def rollover_codes(signed: DataFrame) -> DataFrame:
    """Per rollover parent: rows, distinct codes and their sorted list (NULL as '__NULL__')."""
    return signed.groupBy("parent_signature").agg(
        F.count("*").alias("rows_count"),
        F.sort_array(F.collect_set(_code())).alias("rollover_codes"),
    ).select("parent_signature", "rows_count", F.size("rollover_codes").cast("bigint").alias("n_rollover_codes"),
             "rollover_codes")


def rollover_shapes(signed: DataFrame, k: int = 100) -> DataFrame:
    """Histogram of (new, rollover) row counts over parents having both codes; the ``k`` commonest."""
    per_parent = signed.groupBy("parent_signature").agg(
        F.count_if(F.col("rolloverTransferCode") == "N").alias("n_count"),
        F.count_if(F.col("rolloverTransferCode") == "R").alias("r_count"),
    ).where((F.col("n_count") >= 1) & (F.col("r_count") >= 1))
    shapes = per_parent.groupBy("n_count", "r_count").agg(F.count("*").alias("parents"))
    order = [F.desc("parents"), F.asc("n_count"), F.asc("r_count")]
    top = shapes.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "n_count", "r_count", "parents")


def group_variants(signed: DataFrame, columns: Sequence[str] = fp.VARIANT_COLUMNS) -> DataFrame:
    """Distinct variants of ``columns`` per geographic group, with the group's variant count."""
    cols = list(columns)
    variants = signed.groupBy(GROUP, *cols).agg(F.count("*").alias("row_count"))
    per_group = variants.groupBy(GROUP).agg(F.count("*").alias("variants_in_group"))
    return variants.join(per_group, GROUP).select(
        GROUP, stable_signature(cols).alias("variant_signature"), *cols, "variants_in_group", "row_count"
    )


def variant_discrimination(variants: DataFrame, columns: Sequence[str] = fp.VARIANT_COLUMNS) -> DataFrame:
    """One row per (group, variant, column): the value as text, its count in the group, and a score.

    score = (n - value_count) / (n - 1) for n variants in the group, NULL when n <= 1.
    """
    melted = variants.select(
        GROUP, "variant_signature", "variants_in_group",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                            for c in columns])).alias("m"),
    ).select(GROUP, "variant_signature", "variants_in_group", "m.column_name", "m.value")
    counts = melted.groupBy(GROUP, "column_name", "value").agg(F.count("*").alias("value_count"))
    joined = melted.join(
        counts.withColumnsRenamed({GROUP: "_g", "column_name": "_c", "value": "_v"}),
        (F.col(GROUP) == F.col("_g")) & (F.col("column_name") == F.col("_c")) & F.col("value").eqNullSafe(F.col("_v")),
    )
    n = F.col("variants_in_group")
    return joined.select(
        GROUP, "variant_signature", "variants_in_group", "column_name", "value", "value_count",
        F.when(n > 1, (n - F.col("value_count")) / (n - F.lit(1))).cast("double").alias("discrimination_score"),
    )


def changed_columns(scored: DataFrame) -> DataFrame:
    """Per group with any distinguishing value: the sorted set of changed columns and its popularity."""
    per_group = scored.where(F.col("discrimination_score") > 0).groupBy(GROUP).agg(
        F.count("*").alias("discrimination_column_value_rows"),
        F.sort_array(F.collect_set("column_name")).alias("changed_columns"),
        F.max("variants_in_group").alias("n_variants"),
    )
    patterns = per_group.groupBy(F.to_json("changed_columns").alias("_p")).agg(F.count("*").alias("pattern_count"))
    return per_group.withColumn("_p", F.to_json("changed_columns")).join(patterns, "_p").select(
        GROUP, "discrimination_column_value_rows", F.size("changed_columns").cast("bigint").alias("changed_columns_count"),
        "changed_columns", "n_variants", "pattern_count",
    )


def pattern_frequency(changed: DataFrame) -> DataFrame:
    return changed.groupBy("changed_columns").agg(F.count_distinct(GROUP).alias("groups_count")).orderBy(
        F.desc("groups_count"), F.asc("changed_columns")
    )


def column_importance(scored: DataFrame, columns: Sequence[str] = fp.VARIANT_COLUMNS) -> DataFrame:
    """Per compared column, groups where some variant's value is unique to it; plus one-variant groups."""
    spark = scored.sparkSession
    unique = scored.where((F.col("variants_in_group") > 1) & (F.col("value_count") == 1)) \
        .select("column_name", GROUP).distinct().groupBy("column_name").agg(F.count("*").alias("groups"))
    names = spark.createDataFrame([(c,) for c in columns], "column_name string")
    per_column = names.join(unique, "column_name", "left").select(
        "column_name", F.coalesce("groups", F.lit(0)).cast("bigint").alias("groups"))
    one = scored.where(F.col("variants_in_group") == 1).select(GROUP).distinct().agg(F.count("*").alias("groups")) \
        .select(F.lit("one_variant_group").alias("column_name"), F.col("groups").cast("bigint"))
    return per_column.unionByName(one)


def rankable_columns(scored: DataFrame) -> DataFrame:
    per = scored.groupBy(GROUP, "column_name").agg(F.count_distinct("value").alias("distinct_values"))
    kept = per.where((F.col("distinct_values") == 1) | (F.col("distinct_values") > 2)).withColumn(
        "kind", F.when(F.col("distinct_values") == 1, "constant").otherwise("rankable"))
    return kept.groupBy("column_name", "distinct_values", "kind").agg(F.count("*").alias("groups"))


def pattern_sample(changed: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Up to ``k`` groups per change pattern, drawn by a seeded hash of the group key.

    The draw depends only on the seed and the data; the top-k is applied
    inside each map task before the shuffle.
    """
    w = Window.partitionBy(F.to_json("changed_columns")).orderBy(F.xxhash64(F.lit(seed), F.col(GROUP)), GROUP)
    return changed.withColumn("sample_rank", F.row_number().over(w)).where(F.col("sample_rank") <= k).select(
        "changed_columns", F.col("sample_rank").cast("int"), GROUP, "pattern_count"
    )
