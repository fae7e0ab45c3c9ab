"""Visits, purchases and their clicks, on small made-up clickstreams."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from streamtables.operators.timelines import latest_before, with_sessions
from streamtables.plans import visits
from streamtables.streaming.sinks import drain
from tests.conftest import assert_same_rows
from tests.streams import new_dir

DAY = datetime(2024, 3, 4, tzinfo=timezone.utc)


def at(minutes, seconds=0):
    return DAY + timedelta(minutes=minutes, seconds=seconds)


def lines(spark, clicks):
    rows = [(DAY, f"{user}#{time:%Y-%m-%dT%H:%M:%SZ}#{url}") for user, time, url in clicks]
    return spark.createDataFrame([*rows, (DAY, "u1#no time#/a"), (DAY, "u1#2024-03-04T00:00:00Z#")], "arrival_time timestamp, value string")


def found(df):
    return sorted(tuple(v.astimezone(timezone.utc) if isinstance(v, datetime) else v for v in r) for r in df.collect())


def test_visits_end_after_thirty_minutes(spark):
    clicks = [("u1", at(50), "/b"), ("u1", at(20), "/a"), ("u1", at(80), "/a"), ("u1", at(80), "/a"),  # exactly 30 minutes go on
              ("u1", at(110, 1), "/c"),                                                               # one second more does not
              ("u2", at(0), "/z"), ("u2", at(0), "/y"), ("U2", at(1), "/y")]
    got = visits.visits(lines(spark, clicks)).select(*visits.VISIT_COLUMNS, "landing_page")
    assert found(got) == [
        ("U2", at(1), at(1), 1, 1, "/y"), ("u1", at(20), at(80), 4, 2, "/a"),
        ("u1", at(110, 1), at(110, 1), 1, 1, "/c"), ("u2", at(0), at(0), 2, 2, "/y")]


def test_a_late_click_joins_two_visits(spark):
    clicks = [("u", at(0), "/a"), ("u", at(50), "/b")]
    assert visits.visits(lines(spark, clicks)).count() == 2
    assert found(visits.visits(lines(spark, [*clicks, ("u", at(25), "/c")])).select(*visits.VISIT_COLUMNS)) == [("u", at(0), at(50), 3, 3)]


@pytest.mark.parametrize("block_seconds", [600, 3600, 10**7])
def test_sessions_do_not_depend_on_blocks(spark, block_seconds):
    draw = random.Random(3)
    rows = [(draw.choice("abc"), at(draw.randrange(0, 6000), draw.choice([0, 0, 1]))) for _ in range(400)]
    got = {(r.k, r.t.astimezone(timezone.utc)): r.session_start.astimezone(timezone.utc)
           for r in with_sessions(spark.createDataFrame([*rows, (None, at(1)), ("a", None)], "k string, t timestamp"), "k", "t", 1800,
                                  block_seconds=block_seconds).collect()}
    for key in "abc":
        start = before = None
        for time in sorted({t for k, t in rows if k == key}):
            if before is None or time - before > timedelta(minutes=30):
                start = time
            assert got[key, time] == start
            before = time


def test_latest_before_equals_brute_force(spark):
    draw = random.Random(4)
    history = [(draw.choice(["a", "b", None]), at(draw.randrange(3000)), draw.choice("xyz")) for _ in range(200)]
    events = [(k, draw.choice(["a", "b", "c", None]), draw.choice([None, *[at(draw.randrange(3500)) for _ in range(9)]])) for k in range(150)]
    events.append(events[0])
    got = latest_before(spark.createDataFrame(events, "id int, key string, t timestamp"),
                        spark.createDataFrame(history, "key string, h timestamp, v string"), "key", "t", "h", ["v"])
    want = []
    for event in events:
        known = [(h, v) for k, h, v in history if k is not None and k == event[1] and event[2] is not None and h <= event[2]]
        latest = max((h for h, _ in known), default=None)
        want.append((*event, latest, min((v for h, v in known if h == latest), default=None)))
    assert sorted(found_any(got), key=str) == sorted(want, key=str)


def found_any(df):
    return [tuple(v.astimezone(timezone.utc) if isinstance(v, datetime) else v for v in r) for r in df.collect()]


def test_purchases_belong_to_visits(spark):
    clicks = lines(spark, [("u", at(0), "/a"), ("u", at(10), "/b"), ("u", at(100), "/b"), ("v", at(0), "/a")])
    bought = [(1, "u", at(5)), (2, "u", at(40)), (3, "u", at(40, 1)), (4, "u", at(130)), (5, None, at(5)), (6, "v", at(-1))]
    purchases = spark.createDataFrame(bought, "transaction_id long, user_id string, purchase_time timestamp")
    got = visits.conversion(visits.visits(clicks), purchases)
    assert found(got) == [("/a", 2, 1, 2, 0.5), ("/b", 1, 1, 1, 1.0)]
    last = {r.transaction_id: r.url for r in visits.last_clicks(purchases, clicks).collect()}
    assert last == {1: "/a", 2: "/b", 3: "/b", 4: "/b", 5: None, 6: None}


def test_live_visits_equal_the_batch_job(spark):
    """A stream in three parts, with late clicks that extend and join visits before they close."""
    source, out = new_dir(), new_dir()
    parts = [[("u", at(0), "/a"), ("u", at(55), "/b"), ("v", at(30), "/a")],
             [("u", at(30), "/c"), ("u", at(25), "/a"), ("v", at(0), "/b"), ("w", at(100), "/a"), ("w", at(130), "/a")],
             [("w", at(160, 1), "/b"), ("end", at(3000), "/")]]
    for part in parts:
        lines(spark, part).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema("arrival_time timestamp, value string").parquet(source)
        drain(visits.run_visits(stream, f"{out}/table", f"{out}/checkpoint", delay="2 hours"))
    batch = visits.visits(lines(spark, sum(parts, []))).where("userId <> 'end'").select(*visits.VISIT_COLUMNS)
    assert found(spark.read.parquet(f"{out}/table")) == found(batch)


@pytest.mark.parametrize("name", ["click_sessions", "purchase_last_click", "visit_conversion"])
def test_jobs_match_sql(spark, small_dir, odd_dir, name):
    for data_dir in (small_dir, odd_dir):
        assert_same_rows(getattr(visits, name)(spark, data_dir), data_dir, getattr(visits, f"{name.upper()}_SQL"))
