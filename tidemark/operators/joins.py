"""Join and ordering building blocks that stay balanced when keys are skewed.

* :func:`bounded_broadcast` broadcasts a side only after counting it.
* :func:`range_lookup` finds, for each ticket, the range ``[lo, hi)`` that holds
  it, as an equi-join on (stratum, bucket) instead of a nested-loop range join.
* :func:`bucketed_row_number` and :func:`bucketed_running_sum` number or sum
  rows in order within a partition key without putting a hot key in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` for a shuffle join.

    The count is an action on the (small) side, so only use this for
    dimensions whose size is what is being checked.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def range_lookup(keys: DataFrame, ranges: DataFrame, strata: Sequence[str], ticket: str,
                 lo: str = "lo", hi: str = "hi", total: str = "total", values: Sequence[str] = ("value",),
                 how: str = "left", max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Attach to each ``keys`` row the ``values`` of the range with ``lo <= ticket < hi``.

    ``ranges`` holds, per stratum, contiguous ranges covering ``[0, total)``.
    Each stratum is cut into about as many buckets as it has ranges; a range
    is repeated in every bucket it touches (at most its own count plus the
    bucket count per stratum), and a key joins only its ticket's bucket.
    """
    strata = list(strata)
    per_stratum = ranges.groupBy(*strata).agg(F.count("*").alias("_n"), F.max(total).alias("_total"))
    width = F.greatest(F.ceil(F.col("_total") / F.col("_n")), F.lit(1)).cast("bigint")
    exploded = ranges.join(per_stratum, strata).select(
        *[F.col(s).alias(f"_r_{s}") for s in strata],
        F.col(lo).alias("_r_lo"), F.col(hi).alias("_r_hi"),
        *[F.col(v).alias(f"_r_v_{v}") for v in values],
        width.alias("_r_w"),
        F.explode(F.sequence(F.floor(F.col(lo) / width), F.floor((F.col(hi) - 1) / width))).alias("_r_bucket"),
    )
    widths = exploded.select(*[F.col(f"_r_{s}").alias(s) for s in strata], F.col("_r_w").alias("_w")).distinct()
    side = bounded_broadcast(exploded, max_broadcast_rows)
    k = keys.join(bounded_broadcast(widths, max_broadcast_rows), strata, "left").withColumn(
        "_bucket", F.floor(F.col(ticket) / F.col("_w")))
    cond = [F.col(s) == F.col(f"_r_{s}") for s in strata] + [
        F.col("_bucket") == F.col("_r_bucket"), F.col("_r_lo") <= F.col(ticket), F.col(ticket) < F.col("_r_hi")]
    out = k.join(side, cond, how)
    return out.select(*keys.columns, *[F.col(f"_r_v_{v}").alias(v) for v in values])


def _with_offsets(rows: DataFrame, offsets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` with the offset of their partition and bucket; NULL keys match NULL ones, so no row is lost."""
    named = offsets.withColumnsRenamed({k: f"_of_{k}" for k in keys})
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys])
    return rows.join(named, same).drop(*[f"_of_{k}" for k in keys])


def bucketed_row_number(df: DataFrame, partition: Sequence[str], bucket: Column, order: Sequence[Column],
                        name: str = "row_number") -> DataFrame:
    """1-based position of each row in ``order`` within ``partition``.

    ``bucket`` must be monotone in ``order`` (for example a range of the
    leading sort key). Rows are counted per (partition, bucket), bucket
    offsets come from a window over those counts, and positions from a
    window per (partition, bucket), so a hot partition is spread over buckets.
    """
    p = list(partition)
    b = df.withColumn("_b", bucket)
    counts = b.groupBy(*p, "_b").agg(F.count("*").alias("_c"))
    w_prev = Window.partitionBy(*p).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_c").over(w_prev), F.lit(0))).drop("_c")
    w_in = Window.partitionBy(*p, "_b").orderBy(*order)
    return _with_offsets(b, offsets, p + ["_b"]).withColumn(name, F.col("_off") + F.row_number().over(w_in)).drop("_b", "_off")


def bucketed_running_sum(df: DataFrame, value: str, partition: Sequence[str], bucket: Column,
                         order: Sequence[Column], name: str = "running_sum") -> DataFrame:
    """Inclusive running sum of ``value`` in ``order`` within ``partition`` (``bucket`` monotone in order)."""
    p = list(partition)
    b = df.withColumn("_b", bucket)
    sums = b.groupBy(*p, "_b").agg(F.sum(value).alias("_s"))
    w_prev = Window.partitionBy(*p).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.withColumn("_off", F.coalesce(F.sum("_s").over(w_prev), F.lit(0))).drop("_s")
    w_in = Window.partitionBy(*p, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return _with_offsets(b, offsets, p + ["_b"]).withColumn(name, F.col("_off") + F.sum(value).over(w_in)).drop("_b", "_off")
