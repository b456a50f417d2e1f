import datetime as dt

import pytest
from pyspark.sql import functions as F

from blotter.functions import (
    event_time, month_label, pad_code, parse_flag, percentage, split_fields, string_hash,
)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("line,expected", [
    ("1,T,0110,True,False,1.0", ["1", "T", "0110", "True", "False", "1.0"]),
    ("3,T,0110,True,False,,,", ["3", "T", "0110", "True", "False"]),
    ("4,T,0110,True,False,,7.0", ["4", "T", "0110", "True", "False", "", "7.0"]),
    (",,,", [""]),
    ("", [""]),
    ("a,b,c,d,e,f,,,\r", ["a", "b", "c", "d", "e", "f", "", "", "\r"]),
    (',"x,y",z', ["", '"x', 'y"', "z"]),
])
def test_split_fields_drops_only_trailing_commas(spark, line, expected):
    assert one(spark, split_fields(F.col("v")), line) == expected


@pytest.mark.parametrize("text,expected", [
    ("true", True), ("True", True), ("TRUE", True), ("tRuE", True),
    ("yes", False), ("1", False), ("Y", False), ("", False), (None, False), (" true", False),
])
def test_parse_flag(spark, text, expected):
    assert one(spark, parse_flag(F.col("v")), text) is expected


@pytest.mark.parametrize("code,expected", [
    ("12", "012"), ("110", "0110"), ("031A", "031A"), ("12345", "12345"), ("", "0"),
])
def test_pad_code_adds_exactly_one_zero(spark, code, expected):
    assert one(spark, pad_code(F.col("v")), code) == expected


@pytest.mark.parametrize("text,expected", [
    ("hello", "99162322"), ("Aa", "2112"), ("BB", "2112"), ("", "0"),
    ("polygenelubricants", "-2147483648"),
])
def test_string_hash_matches_utf16_fold(spark, text, expected):
    assert one(spark, string_hash(F.col("v")), text) == expected


def _java_hash(text):
    h = 0
    data = text.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (h * 31 + int.from_bytes(data[i:i + 2], "big")) % 2**32
    return str(h - 2**32 if h >= 2**31 else h)


def test_string_hash_long_lines(spark):
    lines = ["x" * 5000, "ż€\U0001F600", "10000004,unknown,0264,False,True,24.0,\"\",-40.1,-120.8", "ąę" * 300]
    df = spark.createDataFrame([(s,) for s in lines], "v string").select("v", string_hash(F.col("v")).alias("h"))
    assert {r.v: r.h for r in df.collect()} == {s: _java_hash(s) for s in lines}


@pytest.mark.parametrize("text,expected", [
    ("2001-01-01T00:00:00.000Z", "2001-01-01 00:00:00"),
    ("2001-01-31T23:30:00-06:00", "2001-02-01 05:30:00"),
    ("2001-01-01T00:00Z", "2001-01-01 00:00:00"),
    ("2019-03-04T07:22:00.123456789-06:00", "2019-03-04 13:22:00.123456"),
    ("2001-01-01T00:00:00", None),
    ("2001-02-30T00:00:00Z", None),
    ("2001-13-01T00:00:00Z", None),
    ("2001-04-31T00:00:00Z", None),
    ("2019/03/04 10:00", None),
    ("", None),
    ("unknown", None),
    ("Date", None),
    (" 2001-01-01T00:00:00Z", None),
])
def test_event_time_is_strict(spark, text, expected):
    got = one(spark, event_time(F.col("v")), text)
    assert got == (None if expected is None else dt.datetime.fromisoformat(expected))


def test_month_label_uses_the_reports_own_offset(spark):
    df = spark.createDataFrame([("2001-01-31T23:30:00-06:00",), ("2001-02-30T00:00:00Z",), ("",)], "v string")
    ts = event_time(F.col("v"))
    got = [r.m for r in df.select(month_label(F.col("v"), ts).alias("m")).collect()]
    assert got == ["2001-01", "UNKNOWN", "UNKNOWN"]


def test_percentage_keeps_operation_order(spark):
    df = spark.createDataFrame([(7, 25), (2, 5), (1, 1)], "f long, t long")
    got = [r.p for r in df.select(percentage("f", "t").alias("p")).collect()]
    assert got[0] == 28.000000000000004 and got[0] > 28
    assert got[1] == 40.0
    assert got[2] == 100.0
