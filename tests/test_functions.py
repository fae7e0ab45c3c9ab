"""Splitting, parsing and time helpers on small hand-built rows."""

from datetime import date, datetime

import pytest

from streamtables.functions import (
    epoch_seconds_to_timestamp, floor_time, parse_decimal, parse_int32, parse_utc_seconds,
    split_all, split_trimmed, utc_date,
)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first().r


@pytest.mark.parametrize("line,everything,trimmed", [
    ("a  b ", ["a", "", "b", ""], ["a", "", "b"]),
    ("", [""], [""]),
    ("   ", ["", "", "", ""], []),
    ("word", ["word"], ["word"]),
    (" lead", ["", "lead"], ["", "lead"]),
    ("tab\tinside", ["tab\tinside"], ["tab\tinside"]),
    ("Ünïcode 字 🙂", ["Ünïcode", "字", "🙂"], ["Ünïcode", "字", "🙂"]),
])
def test_space_tokenizers(spark, line, everything, trimmed):
    assert one(spark, split_all("v", " "), line) == everything
    assert one(spark, split_trimmed("v", " "), line) == trimmed


def test_separator_is_literal(spark):
    assert one(spark, split_all("v", "."), "a.b") == ["a", "b"]
    assert one(spark, split_trimmed("v", "#"), "u1#t#") == ["u1", "t"]


@pytest.mark.parametrize("text,value", [
    ("42", 42), ("-7", -7), ("+3", 3), (" 5", None), ("5.0", None), ("x", None),
    ("2147483647", 2147483647), ("2147483648", None), ("", None),
])
def test_parse_int32(spark, text, value):
    assert one(spark, parse_int32("v"), text) == value


@pytest.mark.parametrize("text,value", [
    ("3.5", 3.5), ("3", 3.0), ("-1.0", -1.0), (".5", 0.5), ("1e3", 1000.0), ("3,5", None),
    ("NaN", None), ("Infinity", None), ("1.0d", None), ("", None), ("abc", None),
])
def test_parse_decimal(spark, text, value):
    assert one(spark, parse_decimal("v"), text) == value


def test_parse_decimal_options(spark):
    assert one(spark, parse_decimal("v", trim=True), " 1709813883.0 ") == 1709813883.0
    assert one(spark, parse_decimal("v"), " 1.0") is None
    got = one(spark, parse_decimal("v", allow_nan=True), "NaN")
    assert got != got


@pytest.mark.parametrize("text,value", [
    ("2024-03-07T12:09:58Z", datetime(2024, 3, 7, 12, 9, 58)),
    ("2024-03-07 12:09:58", None), ("2024-03-07T12:09:58", None), ("noon", None),
    ("2024-02-30T00:00:00Z", None), (" 2024-03-07T12:09:58Z", None),
])
def test_parse_utc_seconds(spark, text, value):
    assert one(spark, parse_utc_seconds("v"), text) == value


def test_epoch_seconds_keep_microseconds(spark):
    got = one(spark, epoch_seconds_to_timestamp("v"), 1709510570.561218, "v double")
    assert got == datetime(2024, 3, 4, 0, 2, 50, 561218)


def test_floor_and_date(spark):
    ts = datetime(2024, 3, 4, 23, 59, 58, 123456)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    row = df.select(floor_time("t", 10).alias("f"), utc_date("t").alias("d")).first()
    assert row.f == datetime(2024, 3, 4, 23, 59, 50)
    assert row.d == date(2024, 3, 4)
