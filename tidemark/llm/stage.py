"""Results stored once and read again by the steps that follow."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import run_dir

#: Whether Spark deletes what a query has shuffled when the query ends; by default it waits until memory runs short.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_deleted(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside leave no shuffled data behind; only for those whose result is stored."""
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet under the session's shared work folder, and read back.

    Later steps neither compute it again nor depend on the executors that did.
    """
    spark, path = df.sparkSession, run_dir(df.sparkSession, job)
    with shuffles_deleted(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def passing(df: DataFrame, job: str) -> Iterator[DataFrame]:
    """As :func:`stored`, but the files are deleted at the end; only for what no later result reads."""
    spark, path = df.sparkSession, run_dir(df.sparkSession, job)
    with shuffles_deleted(spark):
        df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
