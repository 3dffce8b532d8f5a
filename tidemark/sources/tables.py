"""Reading the stored tables a job starts from."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_bronze(spark: SparkSession, data_dir: str, topics: Iterable[str] | None = None,
                name: str = "cdc_log") -> DataFrame:
    """The Bronze change log, optionally restricted to some topics.

    The topic filter reaches the Parquet scan (and prunes partitions when the
    log is partitioned by topic), so single-entity jobs read only their topics.
    """
    df = read_table(spark, data_dir, name)
    if topics is not None:
        df = df.where(F.col("topic").isin(*list(topics)))
    return df
