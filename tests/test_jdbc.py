"""Round trip of the JDBC source through an embedded Derby database.

Derby runs inside the Spark JVM from a folder of its own, so the test needs
no database server and opens no port.
"""

import datetime as dt
import tempfile

from pyspark.sql import Row

from tidemark.sources.jdbc import column_bounds, read_jdbc, write_jdbc

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def _url(create: bool) -> str:
    folder = tempfile.mkdtemp(prefix="tidemark-derby-")
    return f"jdbc:derby:{folder}/db" + (";create=true" if create else "")


def _rows():
    # Odd rows on purpose: NULL partition values, repeated rows, empty text.
    rows = [Row(id=i, name=f"n{i}", cost=float(i) / 4, day=dt.date(2020, 1, 1) + dt.timedelta(days=i))
            for i in range(1, 501)]
    rows += [Row(id=None, name="no id", cost=None, day=None), Row(id=7, name="n7", cost=1.75,
                                                                    day=dt.date(2020, 1, 8)),
             Row(id=900, name="", cost=0.0, day=dt.date(1999, 12, 31))]
    return rows


def test_append_then_partitioned_read_returns_every_row(spark):
    url = _url(create=True)
    df = spark.createDataFrame(_rows(), "id int, name string, cost double, day date")
    write_jdbc(df, url, "POLICY_COPY", DERBY, connections=3, batch_size=64)
    write_jdbc(df.limit(0), url, "POLICY_COPY", DERBY)

    assert column_bounds(spark, url, "POLICY_COPY", "id", DERBY) == (1, 900)
    back = read_jdbc(spark, url, "POLICY_COPY", DERBY, partition_column="id", num_partitions=5)
    assert back.rdd.getNumPartitions() == 5
    got = sorted((tuple(r) for r in back.select("ID", "NAME", "COST", "DAY").collect()),
                 key=lambda t: (t[0] is None, t[0] or 0, t[1]))
    want = sorted((tuple(r) for r in _rows()), key=lambda t: (t[0] is None, t[0] or 0, t[1]))
    assert got == want


def test_append_adds_to_existing_rows_and_unpartitioned_read(spark):
    url = _url(create=True)
    df = spark.createDataFrame(_rows()[:10], "id int, name string, cost double, day date")
    write_jdbc(df, url, "HOLDER_COPY", DERBY, connections=2)
    write_jdbc(df, url, "HOLDER_COPY", DERBY, connections=1)
    back = read_jdbc(spark, url, "HOLDER_COPY", DERBY)
    assert back.count() == 20
    assert back.groupBy("ID").count().where("count <> 2").count() == 0
