"""Streaming jobs run to completion over a stored change log.

Each job takes ``(spark, data_dir)``, replays ``cdc_log`` from ``data_dir``
through Spark's file stream source with a drain-and-stop trigger into fresh
tables under the session's work folder (``spark.checkpoint.dir``), and
returns what the stream stored. On a live system the same streaming
functions run against the broker with a 30-second trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import run_dir
from tidemark.sources.sinks import read_current
from tidemark.sources.tables import table_path
from tidemark.streaming import bronze as bz


#: Files of 10,000 records that a backfill takes at once: a task's memory then doesn't grow with the log.
BACKFILL_FILES = 20
#: Streams that share an ingest. Each takes whole topic partitions, like the consumers of a group.
INGEST_STREAMS = 4


def _log(data_dir: str) -> str:
    return table_path(data_dir, "cdc_log")


def bronze_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the whole log in several streams, each with at most 10,000 records per micro-batch."""
    base = run_dir(spark, "bronze_ingest")
    table = f"{base}/bronze"
    log, share = spark.read.parquet(_log(data_dir)), F.pmod(F.xxhash64("topic", "partition"), F.lit(INGEST_STREAMS))
    shares = [bz.capped_replay(log.where(share == i), f"{base}/records-{i}") for i in range(INGEST_STREAMS)]
    bz.bronze_shared_ingest(shares, table, [f"{base}/checkpoint-{i}" for i in range(INGEST_STREAMS)])
    return bz.read_bronze_table(spark, table)


def bronze_topic_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the SQL Server topics into a freshly bootstrapped Bronze table, a bounded number of records at a time."""
    base = run_dir(spark, "bronze_backfill")
    table = f"{base}/bronze"
    bz.ensure_bronze_table(spark, table)
    records = bz.capped_replay(spark.read.parquet(_log(data_dir)), f"{base}/records", files=BACKFILL_FILES)
    bz.bronze_topic_backfill(records, table, f"{base}/checkpoint")
    return bz.read_bronze_table(spark, table)


def bronze_idempotent_append(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "bronze_exactly_once")
    table = f"{base}/bronze"
    bz.bronze_idempotent_append(bz.broker_records(spark, path=_log(data_dir)), table, f"{base}/checkpoint")
    return bz.read_bronze_table(spark, table)


def cdc_incremental_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "incremental_state")
    table = f"{base}/state"
    bz.cdc_incremental_apply(bz.broker_records(spark, path=_log(data_dir)), table, f"{base}/checkpoint")
    return bz.read_state(spark, table)


def stream_topic_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "topic_activity")
    table = f"{base}/activity"
    bz.stream_topic_activity(bz.bronze_rows(spark, _log(data_dir)), table, f"{base}/checkpoint")
    return read_current(spark, table)
