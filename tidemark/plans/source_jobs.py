"""Typed tables from what public sources deliver: pages of a records API, and zip archives of name counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import run_dir
from tidemark.sources.archives import NAME_COUNT_SCHEMA, parse_archives
from tidemark.sources.paged_api import fetched_records
from tidemark.sources.sinks import table_replace
from tidemark.sources.tables import read_table

#: Fields of a claim record as the API declares them.
CLAIM_RECORD = T.StructType(
    [T.StructField(name, T.StringType()) for name in ("id", "state", "reportedZipCode", "dateOfLoss", "ratedFloodZone", "floodEvent")]
    + [T.StructField("yearOfLoss", T.LongType())]
    + [T.StructField(name, T.DoubleType()) for name in ("amountPaidOnBuildingClaim", "amountPaidOnContentsClaim")])


def api_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """All claim records of the fetched pages, with the run and page each comes from."""
    return table_replace(fetched_records(read_table(spark, data_dir, "api_pages"), CLAIM_RECORD), run_dir(spark, "api_claims"))


def name_archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-name counts of all registry archives by state, sex, year and name.

    Each archive is opened by one task. Counts of a name that several lines or
    archives report are kept apart, with the archive they come from.
    """
    archives = read_table(spark, data_dir, "name_archives")
    # A file of the table may hold all archives; dealt out by id, they are opened side by side.
    dealt = archives.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "archive_id")
    return parse_archives(dealt.select(F.col("file_name").alias("path"), "content"), NAME_COUNT_SCHEMA).drop("member")
