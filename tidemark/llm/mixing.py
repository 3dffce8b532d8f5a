"""Mix sources to target weights that change in the course of training.

Each source has a schedule: its weight at points of training progress from 0
to 1, straight lines between them. The integral of a schedule says how much of
the source the whole mix takes; its inverse says at what point of training a
given share of that has been taken. Documents of a source queue in random
order, and each is placed where the demand reaches it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.stage import stored
from tidemark.llm.words import WORD_PATTERN

#: Weights of 3, 1 and 2 on average: one source fades, one stays, one grows.
SCHEDULES = [[(0.0, 4.0), (1.0, 2.0)], [(0.0, 1.0), (1.0, 1.0)], [(0.0, 1.0), (1.0, 3.0)]]
#: Documents of a source that are queued together.
QUEUE = 100_000


def _segments(schedule: list[tuple[float, float]]) -> Column:
    """The schedule's lines, each with the integral up to its start and its end."""
    out, total = [], 0.0
    for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]):
        area = (t1 - t0) * (w0 + w1) / 2
        values = {"t0": t0, "w0": w0, "slope": (w1 - w0) / (t1 - t0), "before": total, "upto": total + area}
        out.append(F.struct(*[F.lit(float(v)).alias(k) for k, v in values.items()]))
        total += area
    return F.array(*out)


def _progress(segments: Column, demand: Column) -> Column:
    """The point of training at which the integral of the schedule reaches ``demand``."""
    line = F.coalesce(F.get(F.filter(segments, lambda s: s["upto"] >= demand), F.lit(0)), F.element_at(segments, -1))
    rest, w0, slope = demand - line["before"], line["w0"], line["slope"]
    root = F.sqrt(F.greatest(F.lit(0.0), w0 * w0 + 2 * slope * rest))
    return line["t0"] + F.coalesce(F.try_divide(2 * rest, w0 + root), F.lit(0.0))


def source_targets(sizes: DataFrame, schedules: list[list[tuple[float, float]]], share: float, repeats: int) -> DataFrame:
    """How many words to take from each source.

    ``sizes`` has one row per ``source`` with its ``source_size``. Sources in
    code point order, null last, take the ``schedules`` in turn. They share
    ``share`` times all words by weight; a source that would be read more than
    ``repeats`` times stops there and the others share what it leaves.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(schedules)
    tables = F.array(*[_segments(s) for s in schedules])
    weighed = (sizes.withColumn("schedule", F.get(tables, turn))
               .withColumn("weight", F.element_at("schedule", -1)["upto"])
               .withColumn("most", (repeats * F.col("source_size")).cast("double"))
               .withColumn("full_at", F.col("most") / F.col("weight")))
    every = Window.partitionBy()
    rising = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    left = share * F.sum("source_size").over(every) - F.coalesce(
        F.sum("most").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = left / F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    levels = weighed.withColumn("level", level)
    common = F.max(F.when(F.col("level") < F.col("full_at"), F.col("level"))).over(every)
    return levels.select("source", "source_size", "documents", "schedule", "weight",
                         F.least("most", F.coalesce(common * F.col("weight"), F.col("most"))).alias("target"))


def mix_sources(df: DataFrame, schedules: list[list[tuple[float, float]]] = SCHEDULES, share: float = 1.5,
                repeats: int = 2, seed: int = 17) -> DataFrame:
    """Each row of ``doc_id``, ``source`` and ``size`` with its source's target and its places in training.

    Adds ``source_size``, ``target`` and ``positions``: one number from 0 to 1
    for each time the document is taken, none if it is not. A document is taken
    whole, as long as its middle word lies within the target. Running again
    gives the same mix. Null sizes count as 0, and documents without words are
    never taken. No group of rows grows with a source: long queues are cut into
    stretches whose starts follow from sums.
    """
    new = ["source_size", "target", "positions"]
    kept = [c for c in df.columns if c.lower() not in new]
    rows = df.select(F.struct(*kept).alias("row"), "doc_id", "source",
                     F.coalesce(F.col("size"), F.lit(0)).cast("long").alias("size"),
                     F.xxhash64(F.lit(seed), "doc_id").alias("draw"))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    targets = source_targets(sizes, schedules, share, repeats).withColumnRenamed("source", "named")
    share_of_range = F.col("draw") / F.lit(2.0**64) + 0.5
    queued = (rows.join(targets, F.col("source").eqNullSafe(F.col("named")), "left")
              .withColumn("queue", F.floor(share_of_range * F.ceil(F.col("documents") / QUEUE))))
    earlier = Window.partitionBy("source").orderBy("queue").rowsBetween(Window.unboundedPreceding, -1)
    starts = (queued.groupBy("source", "queue").agg(F.sum("size").alias("length"))
              .select(F.col("source").alias("of"), F.col("queue").alias("number"),
                      F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("start")))
    within = (Window.partitionBy("source", "queue").orderBy("draw", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, 0))
    middle = F.col("start") + F.col("upto") - F.col("size") / 2
    whole = F.element_at("schedule", -1)["upto"]
    places = F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), lambda k: k * F.col("source_size") + middle)
    taken = F.filter(places, lambda p: (p <= F.col("target")) & (F.col("size") > 0))
    positions = F.transform(taken, lambda p: _progress(F.col("schedule"), p / F.col("target") * whole))
    return (queued.withColumn("upto", F.sum("size").over(within))
            .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("queue") == F.col("number")))
            .select("row.*", "source_size", "target", positions.alias("positions")))


def mix_documents(df: DataFrame) -> DataFrame:
    """``df`` (``doc_id``, ``source``, ``text`` and others) with ``positions`` by the number of words of each text.

    Only ids and sizes pass through the mix; texts are joined to the result
    once. Rows that repeat ``doc_id``, source and text are taken together.
    """
    key = ["doc_id", "source", "text_key"]
    sizes = df.select("doc_id", "source", F.xxhash64("text").alias("text_key"), word_count().alias("size"))
    sizes = stored(sizes.groupBy(*key).agg(F.sum("size").alias("size")), "document-sizes")
    mixed = stored(mix_sources(sizes).where(F.size("positions") > 0).select(F.struct(*key).alias("of"), "positions"), "positions")
    rows = df.select(F.struct(*df.columns).alias("row"), F.struct("doc_id", "source", F.xxhash64("text").alias("text_key")).alias("key"))
    kept = [F.col("row")[c].alias(c) for c in df.columns if c.lower() != "positions"]
    return rows.join(mixed, F.col("key") == F.col("of")).select(*kept, "positions")


def training_order(mixed: DataFrame) -> DataFrame:
    """One row for each time a document is taken, sorted by ``position``."""
    return (mixed.withColumn("position", F.explode("positions")).drop("positions")
            .orderBy("position", "doc_id"))


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes and where it first comes, in training order."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    sizes = stored(documents.select("doc_id", "source", word_count().alias("size")), "document-sizes")
    return (mix_sources(sizes)
            .select("doc_id", "size", "source_size", "target", (F.size("positions") * F.col("size")).alias("taken"),
                    F.get("positions", F.lit(0)).alias("position"))
            .orderBy(F.col("position").asc_nulls_last(), "doc_id"))
