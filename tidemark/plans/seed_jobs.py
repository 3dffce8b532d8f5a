"""Seeding the two relational source databases with the prepared population.

The seed population is the first ``n`` loadable holders (by context); each
database receives those holders, their client rows, the policies allocated
to it by the group-preserving split, the eight policy child tables and, for
the Oracle model, one claim per loaded policy. Tables are written parents
first, so foreign keys hold at every point of the load.

Where the rows go is a parameter: :func:`jdbc_writer` appends to the
databases over bounded JDBC connections; :func:`parquet_writer` stores each
table as Parquet under a folder (for review, or as the input of a later
bulk load). Either way every table is built and written by Spark tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import enrich, feeds, linkage, seed
from tidemark.plans import prep_jobs
from tidemark.presets import insurance as ins
from tidemark.session import run_dir
from tidemark.sources.jdbc import write_jdbc
from tidemark.sources.sinks import bucketed, parquet_stage

Writer = Callable[[DataFrame, str, str], DataFrame]


def seed_tables(spark: SparkSession, data_dir: str, n: int = 10_000) -> list[tuple[str, str, DataFrame]]:
    """(system, table, rows) for both databases in load order: parents before children."""
    stage_dir = run_dir(spark, "seed")
    attached = parquet_stage(prep_jobs.attached_rows(spark, data_dir, stage_dir), f"{stage_dir}/attached")
    subset = parquet_stage(seed.referential_subset(enrich.extract_holders(attached), n), f"{stage_dir}/subset")
    split = parquet_stage(prep_jobs.split_policies(spark, data_dir), f"{stage_dir}/split")
    signed = prep_jobs.signed_policies(spark, data_dir)
    nested = parquet_stage(seed.nest_unit_properties(
        signed.select(*[c for c, _ in feeds.fp.POLICY_COLUMNS], "holder_context")), f"{stage_dir}/nested")
    out: list[tuple[str, str, DataFrame]] = []
    for system in ins.SYSTEMS:
        headers = parquet_stage(seed.policy_headers(split, signed, subset, system), f"{stage_dir}/{system}-policies")
        loaded = headers.select(F.col("policy_record_id").alias("id"))
        if system == ins.SQLSERVER:
            out += [(system, "Holder", seed.seed_holders(subset, system)),
                    (system, "PrivateClient", seed.sqlserver_private_clients(attached, subset)),
                    (system, "Policy", seed.sqlserver_policies(headers))]
        else:
            out += [(system, "HOLDER", seed.seed_holders(subset, system)),
                    (system, "PRIVATE_CLIENT", seed.oracle_private_clients(attached, subset)),
                    (system, "POLICY", headers)]
        out += [(system, table, df) for table, df in seed.shred_unit_properties(nested, loaded, system).items()]
        if system == ins.ORACLE:
            edges, _, claims = prep_jobs.claim_edges(spark, data_dir)
            out.append((system, "CLAIM", seed.oracle_claims(linkage.claim_best_policy(edges), headers, claims)))
    return out


def load(tables: list[tuple[str, str, DataFrame]], writer: Writer) -> list[tuple[str, str, DataFrame]]:
    """Write the tables in order; returns what each write stored."""
    return [(system, table, writer(df, system, table)) for system, table, df in tables]


def parquet_writer(folder: str) -> Writer:
    def write(df: DataFrame, system: str, table: str) -> DataFrame:
        return parquet_stage(df, f"{folder}/{system}/{table}")

    return write


def jdbc_writer(urls: dict[str, str], properties: dict[str, dict], connections: int = 2,
                batch_size: int = 10_000) -> Writer:
    """Appends each table to its system's database (``urls[system]``); returns the rows written."""
    def write(df: DataFrame, system: str, table: str) -> DataFrame:
        write_jdbc(df, urls[system], table, properties.get(system), connections, batch_size)
        return df

    return write


def load_log(stored: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """One row per loaded table: its position in the load, system, name, row and column counts."""
    parts = [df.agg(F.count("*").alias("rows")).select(
        F.lit(i + 1).alias("load_order"), F.lit(system).alias("source_system"), F.lit(table).alias("table_name"),
        "rows", F.lit(len(df.columns)).alias("columns")) for i, (system, table, df) in enumerate(stored)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def seed_source_databases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seed load into Parquet stand-ins of both databases, as a load log."""
    folder = run_dir(spark, "seed-load")
    return load_log(load(seed_tables(spark, data_dir), parquet_writer(folder)))


def child_table_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Shred both systems' policies into their stored child tables and flatten these back to one row per policy.

    All tables have the same buckets of the policy id, so neither writing nor
    joining them moves a row after the policies were dealt once.
    """
    out = out_dir or run_dir(spark, "child_tables")
    policies = feeds.one_per_id(feeds.with_code_categories(prep_jobs.split_policies(spark, data_dir)))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    policies = bucketed(policies.repartition(buckets, "id"), f"{out}/policies", "id")
    flat = []
    for system in ins.SYSTEMS:
        stored = {name: bucketed(table, f"{out}/{system}/{name}", table.columns[0])
                  for name, table in seed.child_tables(policies, system).items()}
        flat.append(seed.joined_children(stored, system))
    return flat[0].unionByName(flat[1])
