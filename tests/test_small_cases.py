"""Small hand-computed cases: windows, repeats, ratings, sensors, cubes."""

import re
from datetime import datetime, timedelta

import pytest

from streamtables.plans import addresses, clicks, sensors, transactions, words

D = datetime(2024, 1, 1)


def at(seconds):
    return D + timedelta(seconds=seconds)


def test_sliding_word_counts(spark):
    # Windows are 30 s long and start every 10 s, so the line of 2 s is in three of them.
    lines = spark.createDataFrame([(at(2), "plum fig"), (at(13), "fig fig"), (at(27), "quince")],
                                  "arrival_time timestamp, value string")
    got = {}
    for r in words.sliding_word_counts(lines).collect():
        got.setdefault(int((r.window_end - D).total_seconds()), {})[r.word] = r["count"]
    assert got == {10: {"plum": 1, "fig": 1}, 20: {"plum": 1, "fig": 3}, 30: {"plum": 1, "fig": 3, "quince": 1},
                   40: {"fig": 2, "quince": 1}, 50: {"quince": 1}}
    per_batch = {(r.batch_start, r.word): r["count"] for r in words.batch_word_counts(lines).collect()}
    assert per_batch == {(at(0), "plum"): 1, (at(0), "fig"): 1, (at(10), "fig"): 2, (at(25), "quince"): 1}


def test_repeated_address_records(spark):
    lines = spark.createDataFrame([(at(1), "10.0.0.1,1.0"), (at(1), "10.0.0.1,1.0"), (at(1), "10.0.0.1, 2.0"),
                                   (at(1), "10.0.0.1"), (at(1), "::1,x")], "arrival_time timestamp, value string")
    rows = addresses.repeats(lines).collect()
    assert len(rows) == 6
    assert {(r.timestamp, r["count"]) for r in rows} == {(1.0, 2), (2.0, 1)}
    assert sorted(r.value for r in addresses.rejected_hits(lines).collect()) == ["10.0.0.1", "::1,x"]


def test_user_activity_windows(spark):
    lines = spark.createDataFrame([
        (D, "u1#2024-01-01T12:01:00Z#/a"), (D, "u1#2024-01-01T12:05:00Z#/b"),
        (D, "u2#2024-01-01T12:06:00Z#/c"), (D, "u3#2024-01-01 12:06:00#/c"), (D, "u4#2024-01-01T12:06:00Z#"),
    ], "arrival_time timestamp, value string")
    got = {(r.window_start.strftime("%H:%M"), r.userId): r.clickCount for r in clicks.activity(lines).collect()}
    assert got == {("11:55", "u1"): 1, ("12:00", "u1"): 2, ("12:00", "u2"): 1,
                   ("12:05", "u1"): 1, ("12:05", "u2"): 1}
    ordered = [(r.window_start.strftime("%H:%M"), r.clickCount) for r in clicks.busiest_first(clicks.activity(lines)).collect()]
    assert ordered[1] == ("12:00", 2)


def test_sensor_windows(spark):
    rows = [(0.5, "d1", 40.0, 0.25), (7199.5, "d1", 60.0, 0.75), (7200.0, "d1", 80.0, 1.0),
            (10.0, "d2", None, 0.5), (None, "d3", 1.0, 1.0)]
    df = spark.createDataFrame(rows, "ts double, device string, humidity double, lpg double")
    got = {(r.device, int((r.window_start - datetime(1970, 1, 1)).total_seconds())): (r.humidity_avg, r.lpg_avg)
           for r in sensors.trends(sensors.with_instant(df)).collect()}
    assert got == {("d1", 0): (50.0, 0.5), ("d1", 7200): (80.0, 1.0), ("d2", 0): (None, 0.5)}


def test_transaction_cube_levels(spark):
    def msg(user):
        return f'{{"transaction_id": 1, "user_id": "{user}"}}'.encode()
    rows = [("transactions", 0, 0, datetime(2024, 1, 1, 12, 1), msg("a")),
            ("transactions", 0, 1, datetime(2024, 1, 1, 12, 2), msg("b")),
            ("transactions", 0, 2, datetime(2024, 1, 1, 12, 36), msg("a"))]
    records = spark.createDataFrame(rows, "topic string, partition_id int, record_offset long, "
                                          "record_time timestamp, value binary")
    cube = transactions.window_user_cube(transactions.decode_transaction_records(records)).collect()
    by_level = {}
    for r in cube:
        start = r.window_start.strftime("%H:%M") if r.window_start else None
        by_level.setdefault(r.grouping_id, set()).add((start, r.user_id, r["count"]))
    assert by_level == {
        0: {("12:00", "a", 1), ("12:00", "b", 1), ("12:35", "a", 1)},
        1: {("12:00", None, 2), ("12:35", None, 1)},
        2: {(None, "a", 2), (None, "b", 1)},
        3: {(None, None, 3)},
    }


def test_active_users_are_close(spark):
    # Day d has users d*100 to d*100 + 2999, each with two equal lines; nobody clicks on the third day.
    days = [0, 1, 3, 8]
    lines = spark.createDataFrame([(d,) for d in days], "d int").selectExpr(
        "timestamp'2024-01-01' as arrival_time", "explode(sequence(d * 100, d * 100 + 2999)) as u", "d", "explode(array(1, 2)) as again").selectExpr(
        "arrival_time", "concat(u, '#', date_add(date'2024-01-01', d), 'T10:00:00Z#/page') as value")
    got = {r.day.day - 1: (r.daily, r.weekly) for r in clicks.trailing_weeks(clicks.daily_users(lines)).collect()}
    true = {d: (3000, len({u for e in days if d - 6 <= e <= d for u in range(e * 100, e * 100 + 3000)})) for d in days}
    assert got.keys() == true.keys()
    assert all(abs(g - t) <= 0.05 * t for d in days for g, t in zip(got[d], true[d]))


def test_smoke_alarms_add_each_reading_a_fixed_number_of_times(spark):
    """A frame that slides over the hour before would be summed anew for every reading in it."""
    start = 1_709_510_400
    rows = [(start + 7.5 * k, "a", float(k % 13 == 0) * 40 + k % 3 + 1) for k in range(1200)]
    rows += [(start + 3600.0 * k, "b", 10.0 ** k) for k in range(4)] + [(start + 10_801.0, "b", 1e9)]
    got = sensors.alarms(spark.createDataFrame(rows, "ts double, device string, smoke double"))
    expected = {}
    for ts, device, smoke in rows:
        hour = [s for t, d, s in rows if d == device and ts - 3600 <= t < ts]
        if hour and smoke > 5 * sum(hour) / len(hour):
            expected[device, ts] = sum(hour) / len(hour)
    found = {(r.device, r.t): r.usual_smoke for r in got.selectExpr("device", "unix_micros(ts) / 1e6 as t", "usual_smoke").collect()}
    assert found == pytest.approx(expected) and ("b", start + 3600.0) in found
    frames = re.findall(r"specifiedwindowframe\(RangeFrame, ([a-z]+)", got._jdf.queryExecution().optimizedPlan().toString())
    assert frames and set(frames) == {"unboundedpreceding"}
