"""Sinks: versioned table replacement, single-file exports, CSV review files, staged Parquet.

Replacement never deletes what a path already holds: each write goes to a
new version folder that becomes visible only once complete (Spark's
``_SUCCESS`` marker), and readers take the newest complete version. That
makes a replace atomic for readers and keeps earlier versions for rollback.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def new_version_name() -> str:
    return f"v-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def complete_versions(spark: SparkSession, path: str) -> list[str]:
    """Version folders under ``path`` that finished writing, oldest first."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    names = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v-") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            names.append(name)
    return sorted(names)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of a table written by :func:`table_replace`."""
    versions = complete_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no complete version under {path}")
    return spark.read.parquet(f"{path.rstrip('/')}/{versions[-1]}")


def table_replace(df: DataFrame, path: str, refuse_empty: bool = False, partition_by=None) -> DataFrame:
    """Replace a table as a whole by writing a new version; returns the stored version.

    With ``refuse_empty`` an empty result raises and the table stays as it was:
    the result is written aside and becomes a version once it is known to have
    rows, so it is computed only once.
    """
    version = new_version_name()
    target = f"{path.rstrip('/')}/{version}"
    written = f"{path.rstrip('/')}/unchecked-{version}" if refuse_empty else target
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(written)
    if refuse_empty:
        fs, source = _fs(df.sparkSession, written)
        if df.sparkSession.read.schema(df.schema).parquet(written).isEmpty():
            fs.delete(source, True)
            raise ValueError(f"refusing to replace {path} with an empty result")
        if not fs.rename(source, _fs(df.sparkSession, target)[1]):
            raise RuntimeError(f"could not publish {target}")
    return df.sparkSession.read.parquet(target)


def parquet_stage(df: DataFrame, path: str) -> DataFrame:
    """Write a stage's output and continue from the stored copy (a lineage cut)."""
    return table_replace(df, path)


def single_file_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as exactly one Parquet file named ``path`` and read it back.

    The data passes through one task, so this is for report-sized extracts;
    the file is written into a staging folder made for this call and then
    renamed. An existing ``path`` is an error, never overwritten.
    """
    spark = df.sparkSession
    fs, target = _fs(spark, path)
    if fs.exists(target):
        raise FileExistsError(path)
    staging = f"{path}.staging-{uuid.uuid4().hex[:8]}"
    df.repartition(1).write.mode("errorifexists").parquet(staging)
    jvm = spark.sparkContext._jvm
    parts = [st.getPath() for st in fs.listStatus(jvm.org.apache.hadoop.fs.Path(staging))
             if st.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file, found {len(parts)}")
    if not fs.rename(parts[0], target):
        raise RuntimeError(f"could not move the export to {path}")
    fs.delete(jvm.org.apache.hadoop.fs.Path(staging), True)
    return spark.read.parquet(path)


def csv_export(df: DataFrame, path: str) -> DataFrame:
    """Write a review extract as CSV with a header; arrays become JSON text."""
    cols = [F.to_json(F.col(f.name)).alias(f.name) if f.dataType.typeName() in ("array", "map", "struct") else F.col(f.name)
            for f in df.schema.fields]
    out = df.select(*cols)
    # Quotes inside a value are doubled, as spreadsheets read them.
    out.write.mode("errorifexists").options(header=True, escape='"').csv(path)
    return out.sparkSession.read.options(header=True, escape='"').schema(out.schema).csv(path)


def rolling_parquet(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Snappy Parquet that starts a new file every ``rows_per_file`` rows within each task."""
    df.write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file).option("compression", "snappy").parquet(path)
    return df.sparkSession.read.parquet(path)


def bucketed(df: DataFrame, path: str, key: str) -> DataFrame:
    """``df`` stored in as many buckets of ``key`` as there are shuffle partitions, and read back.

    Tables of equal buckets are joined on their keys without a shuffle. ``df``
    should be partitioned by ``key``, or every task writes to every bucket.
    """
    spark = df.sparkSession
    name = f"bucketed_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.mode("errorifexists").bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(name)
    table = spark.table(name)
    table.schema  # looks the table up now, while the catalog has it
    # The files stay: the catalog only lends its knowledge of the buckets.
    spark.sql(f"DROP TABLE {name}")
    return table
