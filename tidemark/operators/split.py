"""Group-preserving portfolio split and the series statistics around it.

The split needs a running total over groups in hash order, which a plain
unpartitioned window would compute in one task. Here groups are first
counted, then bucketed by the leading hex digits of their hash: bucket totals
(at most 16**digits rows, a proven bound, so broadcast is safe) give each
bucket's starting offset, and a window partitioned by bucket adds the running
sum inside it. Since the hash is uniform, buckets stay balanced.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.presets import insurance as ins


def running_group_totals(rows: DataFrame, key: str, prefix_digits: int = 3) -> DataFrame:
    """Per group: rows_count, the inclusive running sum in key order, and the grand total."""
    groups = rows.groupBy(key).agg(F.count("*").alias("rows_count")).withColumn(
        "_bucket", F.substring(key, 1, prefix_digits)
    )
    buckets = groups.groupBy("_bucket").agg(F.sum("rows_count").alias("_bucket_rows"))
    before = Window.orderBy(F.col("_bucket").cast("binary")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    offsets = buckets.select(
        "_bucket",
        F.coalesce(F.sum("_bucket_rows").over(before), F.lit(0)).alias("_offset"),
        F.sum("_bucket_rows").over(everything).alias("total"),
    )
    inside = Window.partitionBy("_bucket").orderBy(F.col(key).cast("binary")).rowsBetween(Window.unboundedPreceding, 0)
    return groups.join(F.broadcast(offsets), "_bucket").select(
        key, "rows_count", (F.col("_offset") + F.sum("rows_count").over(inside)).alias("accumulative_rows_sum"), "total"
    )


def group_preserving_split(rows: DataFrame, key: str = "splitting_hash", share: str = "0.70",
                           first: str = ins.SQLSERVER, second: str = ins.ORACLE, prefix_digits: int = 3) -> DataFrame:
    """Label every row ``first`` while its group's running total is within ``share`` of all rows.

    The comparison is exact integer arithmetic on the rational ``share``.
    Returns one row per input row with the group's counts and label.
    """
    frac = Fraction(share)
    totals = running_group_totals(rows, key, prefix_digits)
    label = F.when(
        F.col("accumulative_rows_sum") * F.lit(frac.denominator) <= F.col("total") * F.lit(frac.numerator), F.lit(first)
    ).otherwise(F.lit(second))
    labelled = totals.select(key, "rows_count", "accumulative_rows_sum", label.alias("source_system"))
    return rows.join(labelled, key)


def split_key_overlap(split: DataFrame) -> DataFrame:
    def overlapping(col: str, name: str) -> DataFrame:
        return split.select(col, "source_system").distinct().groupBy(col).count() \
            .agg(F.count_if(F.col("count") > 1).alias(name))

    from tidemark.operators.identity import single_rows

    return single_rows(overlapping("series_signature", "overlapping_series"),
                       overlapping("geo_group_series", "overlapping_geo_groups"))


def split_conservation(typed: DataFrame, split: DataFrame, key: str = "splitting_hash") -> DataFrame:
    from tidemark.operators.identity import single_rows

    labels = split.groupBy(key).agg(F.count_distinct("source_system").alias("n"))
    row = single_rows(
        typed.agg(F.count("*").alias("total_rows")),
        split.agg(F.count_if(F.col("source_system") == ins.SQLSERVER).alias("sqlserver_rows"),
                  F.count_if(F.col("source_system") == ins.ORACLE).alias("oracle_rows")),
        labels.agg(F.count_if(F.col("n") > 1).alias("split_groups")),
    )
    return row.withColumn(
        "conserved", (F.col("sqlserver_rows") + F.col("oracle_rows") == F.col("total_rows")) & (F.col("split_groups") == 0)
    )


def series_sizes(signed: DataFrame) -> DataFrame:
    return signed.groupBy("series_signature", "geo_group_series").agg(F.count("*").alias("size"))


def series_stats(signed: DataFrame) -> DataFrame:
    return series_sizes(signed).agg(
        F.count("*").alias("groups"), F.avg("size").alias("avg_size"), F.max("size").alias("max_size")
    )


def top_series(signed: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` largest series groups; the planner keeps only the top ``k`` of each task."""
    top = series_sizes(signed).orderBy(F.desc("size"), "series_signature", "geo_group_series").limit(k)
    w = Window.orderBy(F.desc("size"), "series_signature", "geo_group_series")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "series_signature", "geo_group_series", "size")


def series_dependency(signatures: DataFrame) -> DataFrame:
    """Series whose rows fall in more than one geographic group."""
    return signatures.groupBy("series_signature").agg(
        F.count_distinct("geo_group_series").alias("geo_groups"), F.count("*").alias("rows")
    ).where(F.col("geo_groups") > 1)
