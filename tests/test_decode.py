"""Decoding of Connect values, names, signatures and tickets."""

import base64
import hashlib
import json

import pytest
from pyspark.sql import functions as F

from tidemark.functions import decode
from tidemark.functions.hashing import stable_signature, ticket
from tidemark.functions.text import norm, snake_case, usable_value


def b64_of(n: int, width: int | None = None) -> str:
    width = width or max(1, (n.bit_length() + 8) // 8)
    return base64.b64encode(n.to_bytes(width, "big", signed=True)).decode()


CASES = [("AA==", "0"), ("AIA=", "128"), ("/38=", "-129"), ("/w==", "-1"), ("Ag==", "2"), ("C98=", "3039"),
         ("BWvHXi1jD///", str(10**20 - 1)), ("+pQ4odKc8AAB", str(-(10**20 - 1)))]


def test_integer_text_known_values(spark):
    df = spark.createDataFrame([(a,) for a, _ in CASES] + [(None,)], "v string")
    got = [r[0] for r in decode.with_decoded_decimals(df, [("v", "t", None, None)]).select("t").collect()]
    assert got == [b for _, b in CASES] + [None]


def test_integer_text_round_trip_wide_values(spark):
    values = [0, 1, -1, 127, -128, 2**63 - 1, -(2**63), 2**64, -(2**64) - 7, 10**38 - 1, -(10**38 - 1), 123456789012345678901234567]
    df = spark.createDataFrame([(b64_of(v),) for v in values], "v string")
    got = [r[0] for r in decode.with_decoded_decimals(df, [("v", "t", None, None)]).select("t").collect()]
    assert got == [str(v) for v in values]


def test_decimal_text_and_value(spark):
    df = spark.createDataFrame([("NRnA", 4), ("BNI=", 2), ("AIA=", 0), (b64_of(-5), 3), (b64_of(7), 6)], "v string, s int")
    got = [r[0] for r in decode.with_decoded_decimals(df, [("v", "t", "s", None)]).select("t").collect()]
    assert got == ["348.0000", "12.34", "128", "-0.005", "0.000007"]
    one = spark.createDataFrame([("BNI=",)], "v string").select(decode.decimal_value(F.col("v"), 10, 2).alias("d"))
    assert str(one.collect()[0][0]) == "12.34"


def test_malformed_base64_raises(spark):
    df = spark.createDataFrame([("abc",)], "v string")
    with pytest.raises(Exception):
        decode.with_decoded_decimals(df, [("v", "t", None, None)]).collect()


def test_temporal_decoding(spark):
    df = spark.createDataFrame([(1, 2000, 2000000, -1)], "d long, ms long, us long, neg long")
    r = df.select(
        decode.epoch_days_to_date("d").cast("string"),
        decode.epoch_millis_utc_text("ms"),
        decode.epoch_micros_utc_text("us"),
        decode.epoch_millis_to_date("neg").cast("string"),
        decode.epoch_millis_to_date(F.lit(1728000000000)).cast("string"),
    ).collect()[0]
    assert tuple(r) == ("1970-01-02", "1970-01-01 00:00:02.000", "1970-01-01 00:00:02.000000", "1969-12-31", "2024-10-04")


def test_snake_case():
    assert [snake_case(n) for n in ["XMLParser", "ZIPCode2Value", "PolicyId", "ABC", "AB_PRENOM", "policy_row_id"]] == [
        "xml_parser", "zip_code2_value", "policy_id", "abc", "ab_prenom", "policy_row_id"]


def test_usable_value_and_norm(spark):
    vals = [None, "", "   ", "N/A", "na", " NA ", "Unknown", "currently   unavailable", "Not\tApplicable", "10001", "null"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(usable_value(F.col("v"))).collect()]
    assert got == [False, False, False, True, False, False, False, False, False, True, False]
    n = spark.createDataFrame([("  Ada   EXEMPLE ",), ("\tx  y",)], "v string").select(norm(F.col("v"))).collect()
    assert [r[0] for r in n] == ["ada exemple", " x y"]


def test_stable_signature_matches_json_sha256(spark):
    df = spark.createDataFrame([("10001", 1, None, True)], "a string, b int, c string, d boolean")
    got = df.select(stable_signature(["a", "b", "c", "d"])).collect()[0][0]
    text = json.dumps({"a": "10001", "b": 1, "c": None, "d": True}, separators=(",", ":"))
    assert got == hashlib.sha256(text.encode()).hexdigest()


def test_ticket_is_deterministic_and_in_range(spark):
    df = spark.range(200).select(F.sha2(F.col("id").cast("string"), 256).alias("k"))
    rows = df.select(ticket(F.col("k"), "AGE", 61).alias("t")).collect()
    assert all(0 <= r[0] < 61 for r in rows)
    again = df.repartition(7).select(ticket(F.col("k"), "AGE", 61).alias("t")).collect()
    assert sorted(r[0] for r in rows) == sorted(r[0] for r in again)
    assert spark.range(1).select(ticket(F.lit("x"), "AGE", 0)).collect()[0][0] is None
