"""Relational databases over JDBC: parallel whole-table reads and bounded batched appends.

Reads split a table into ``num_partitions`` ranges of a numeric, date or
timestamp column so several executors read at once; the column's bounds
come from one aggregate query the database answers itself. Writes append
in batches over at most ``connections`` concurrent connections, so a large
load does not open one connection per Spark partition. Credentials are
passed as connection properties and are never logged or returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _options(url: str, properties: dict | None) -> dict:
    return {"url": url, **(properties or {})}


def column_bounds(spark: SparkSession, url: str, table: str, column: str,
                  properties: dict | None = None, quote: str = '"') -> tuple:
    """(min, max) of ``column`` in ``table``, computed by the database.

    The column is quoted (ANSI double quotes by default; pass the database's
    own quote, such as a backtick, where it differs) because tables that
    Spark creates keep the DataFrame's exact column case.
    """
    col = f"{quote}{column}{quote}"
    row = (spark.read.format("jdbc").options(**_options(url, properties))
           .option("query", f"SELECT MIN({col}) AS lo, MAX({col}) AS hi FROM {table}").load().first())
    return row[0], row[1]


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, num_partitions: int = 8,
              fetch_size: int = 10_000, quote: str = '"') -> DataFrame:
    """A whole table; with ``partition_column`` it is read as ``num_partitions`` parallel ranges.

    The ranges only split the work: rows outside the bounds (or NULL in the
    column) land in the first or last range, so nothing is left out.
    """
    reader = (spark.read.format("jdbc").options(**_options(url, properties))
              .option("dbtable", table).option("fetchsize", str(fetch_size)))
    if partition_column:
        lo, hi = column_bounds(spark, url, table, partition_column, properties, quote)
        if lo is not None and hi is not None and lo != hi:
            reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lo))
                      .option("upperBound", str(hi)).option("numPartitions", str(num_partitions)))
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
               connections: int = 2, batch_size: int = 10_000) -> None:
    """Append ``df`` to ``table`` in batches of ``batch_size`` over at most ``connections`` connections.

    The rows are spread evenly over ``connections`` tasks at the sink
    (a shuffle), so the upstream stage keeps its own parallelism.
    """
    (df.repartition(connections).write.format("jdbc").options(**_options(url, properties))
     .option("dbtable", table).option("batchsize", str(batch_size))
     .option("numPartitions", str(connections)).mode("append").save())
