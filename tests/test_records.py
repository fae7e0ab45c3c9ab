"""Message decoding and encoding, tokenizing and sampling."""

import json
import math
from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamtables.functions.parse import parse_decimal
from streamtables.functions.text import split_trimmed
from streamtables.operators.records import decode_json, encode_json, sample_rows, tokenize
from streamtables.plans.addresses import decode_addresses
from streamtables.plans.sensors import encode_readings


def test_encode_json_round_trip(spark):
    rows = [(1709510570.561218, "dev-ä字", None, True, datetime(2024, 3, 4, 0, 5, 0, 1))]
    df = spark.createDataFrame(rows, "ts double, device string, co double, light boolean, arrival_time timestamp")
    value = encode_readings(df).first().value
    obj = json.loads(value)
    assert obj == {"ts": 1709510570.561218, "device": "dev-ä字", "light": True,
                   "arrival_time": "2024-03-04T00:05:00.000001Z"}


def test_encode_json_all_columns(spark):
    df = spark.createDataFrame([(1, "a")], "x int, y string")
    assert json.loads(encode_json(df).first().value) == {"x": 1, "y": "a"}


def test_tokenize_positions_rebuild_line(spark):
    lines = spark.createDataFrame([(1, "a  b "), (2, ""), (3, "x")], "line_id long, value string")
    toks = tokenize(lines, keep_trailing_empty=True, pos="pos", keep=["line_id"]).collect()
    by_line = {}
    for r in sorted(toks, key=lambda r: (r.line_id, r.pos)):
        by_line.setdefault(r.line_id, []).append(r.token)
    assert {k: " ".join(v) for k, v in by_line.items()} == {1: "a  b ", 2: "", 3: "x"}


def test_sample_rows_bounds_and_repeatability(spark):
    n = 20000
    df = spark.range(n).select((F.col("id") % 3).alias("ad_id"), F.lit(1).alias("v"))
    kept = sample_rows(df, 0.1, seed=11)
    k = kept.count()
    assert abs(k - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1
    assert kept.exceptAll(df).count() == 0
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, sample_rows(df, 0.1, seed=11).collect()))
    per_ad = {r.ad_id: r.c for r in kept.groupBy("ad_id").agg(F.count("*").alias("c")).collect()}
    for ad, c in per_ad.items():
        m = n / 3
        assert abs(c / m - 0.1) <= 4 * math.sqrt(0.09 / m)


def test_decode_delimited_policies(spark):
    from streamtables.functions.parse import parse_int32
    from streamtables.operators.records import decode_delimited
    # Made-up ip,count lines: one good, one short, one unreadable, one with an extra field.
    lines = spark.createDataFrame([("a,1",), ("b",), ("c,x",), ("d,4,extra",)], "value string")
    fields = [("name", None), ("n", parse_int32)]
    kept = [tuple(r) for r in decode_delimited(lines, fields).collect()]
    assert kept == [("a", 1), ("b", None), ("c", None), ("d", 4)]
    assert [tuple(r) for r in decode_delimited(lines, fields, on_error="drop").collect()] == [("a", 1), ("d", 4)]
    try:
        decode_delimited(lines, fields, on_error="fail").collect()
    except Exception as exc:
        assert "malformed line: b" in str(exc) or "malformed line: c,x" in str(exc)
    else:
        raise AssertionError("a short line must fail the job")


def test_summary_view_is_cached_and_replaced(spark, small_dir):
    from streamtables.plans import sensors
    first = sensors.sensor_summary(spark, small_dir)
    assert spark.catalog.isCached(sensors.SUMMARY_VIEW)
    total = spark.read.parquet(small_dir + "/sensor_readings.parquet").count()
    assert first.agg(F.sum("readings")).first()[0] == total
    sensors.sensor_summary(spark, small_dir)
    assert spark.catalog.isCached(sensors.SUMMARY_VIEW)


def test_damaged_json_messages(spark):
    # Made-up messages: one good, the others damaged or with fields of another type.
    time = '"event_time":"2024-03-04T10:01:02.5Z"'
    cases = {
        "{%s,\"name\":\" A \",\"count\":3}" % time: (True, " A ", 3), '{"name":5,"count":"3"}': (False, None, None),
        '{"name":true,"count":2.5}': (False, None, None), '{"event_time":1709510400,"name":"b"}': (False, "b", None),
        '{"event_time":"2024","count":4}': (False, None, 4), '{"name":"c"} trailing': (False, None, None),
        '{"name":"c"}{"name":"d"}': (False, None, None), '{"name":"c"},{"name":"d"}': (False, None, None),
        '{"name":"c"': (False, None, None), "": (False, None, None), '["x"]': (False, None, None),
        '{"count":2147483648,"name":null}': (False, None, None),
    }
    df = spark.createDataFrame([(k,) for k in cases], "value string")
    got = {r.value: (r.event_time is not None, r.name, r["count"]) for r in decode_json(
        df, StructType.fromDDL("event_time timestamp, name string, count int"), keep=["value"]).collect()}
    assert got == cases


def test_damaged_lines(spark):
    # Made-up lines at the edges of the formats.
    one = spark.createDataFrame([("a  \r", "1e999", "\t5 ")], "line string, big string, spaced string")
    row = one.select(split_trimmed("line"), parse_decimal("big"), parse_decimal("spaced", trim=True)).first()
    assert tuple(row) == (["a", "", "\r"], None, 5.0)
    hits = spark.createDataFrame([(datetime(2024, 1, 1), v) for v in (",", "ip,\t5")], "arrival_time timestamp, value string")
    assert [(r.ip, r.timestamp) for r in decode_addresses(hits).collect()] == [("", None), ("ip", 5.0)]
