"""Positions and running sums over buckets keep every row."""

from pyspark.sql import functions as F

from tidemark.operators.joins import bucketed_row_number, bucketed_running_sum


def test_rows_without_a_bucket_or_partition_stay(spark):
    rows = [("a", None, 1), ("a", None, 2), ("a", 3, 4), ("a", 12, 8), (None, 5, 16), (None, None, 32)]
    df = spark.createDataFrame(rows, "zip string, id int, n int")
    order = [F.col("id"), F.col("n")]
    numbered = bucketed_row_number(df, ["zip"], F.floor(F.col("id") / 10), order)
    assert {(r["n"], r["row_number"]) for r in numbered.collect()} == {(1, 1), (2, 2), (4, 3), (8, 4), (32, 1), (16, 2)}
    summed = bucketed_running_sum(df, "n", ["zip"], F.floor(F.col("id") / 10), order)
    assert {(r["n"], r["running_sum"]) for r in summed.collect()} == {(1, 1), (2, 3), (4, 7), (8, 15), (32, 32), (16, 48)}
