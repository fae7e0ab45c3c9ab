"""Batch interval matching and watermark replay against brute-force versions."""

import random
from datetime import datetime, timedelta


from streamtables.operators.joins import enrich, interval_pairs, small_enough
from streamtables.streaming import replay

T0 = datetime(2024, 3, 4)


def _random_events(seed, n, keys, span_s, hot=None):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        key = hot if hot is not None and rng.random() < 0.4 else rng.choice(keys)
        rows.append((key, T0 + timedelta(seconds=rng.uniform(0, span_s))))
    return rows


def test_interval_pairs_equals_brute_force(spark):
    left = _random_events(1, 300, [1, 2, 3, None], 1800, hot=1)
    right = _random_events(2, 300, [1, 2, 4], 1800, hot=1)
    # exact boundaries: equal times and exactly one minute later
    left += [(9, T0), (9, T0)]
    right += [(9, T0), (9, T0 + timedelta(seconds=60)), (9, T0 + timedelta(seconds=60, microseconds=1))]
    ldf = spark.createDataFrame(left, "k long, lt timestamp")
    rdf = spark.createDataFrame(right, "k long, rt timestamp")
    got = sorted(tuple(r) for r in interval_pairs(ldf, rdf, "k", "lt", "rt", 60).select("k", "lt", "rt").collect())
    want = sorted((lk, lt, rt) for lk, lt in left for rk, rt in right
                  if lk is not None and lk == rk and lt <= rt <= lt + timedelta(seconds=60))
    assert got == want


def test_interval_pairs_plan_has_no_product(spark):
    ldf = spark.createDataFrame([(1, T0)], "k long, lt timestamp")
    rdf = spark.createDataFrame([(1, T0)], "k long, rt timestamp")
    plan = interval_pairs(ldf, rdf, "k", "lt", "rt", 60)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_enrich_broadcasts_only_small_dimensions(spark):
    facts = spark.range(100).withColumnRenamed("id", "k")
    dim = spark.range(10).withColumnRenamed("id", "d")
    assert small_enough(dim, 10) and not small_enough(dim, 9)
    small = enrich(facts, dim, facts.k == dim.d, broadcast_max_rows=10)
    large = enrich(facts, dim, facts.k == dim.d, broadcast_max_rows=5)
    assert small.count() == large.count() == 10
    assert "BroadcastHashJoin" in small._jdf.queryExecution().executedPlan().toString()


def _brute_watermarks(batches, delays):
    """batches: {batch: [list of event times per input]} -> {batch: watermark}."""
    out = {}
    seen = [None] * len(delays)
    for b in sorted(batches):
        if all(s is not None for s in seen):
            out[b] = min(s - timedelta(seconds=d) for s, d in zip(seen, delays))
        else:
            out[b] = None
        for i, times in enumerate(batches[b]):
            times = [t for t in times if t is not None]
            if times:
                seen[i] = max(times) if seen[i] is None else max(seen[i], max(times))
    return out


def test_batch_watermarks_equal_brute_force(spark):
    rng = random.Random(5)
    rows_a, rows_b = [], []
    batches = {}
    for i in range(400):
        b = T0 + timedelta(hours=7 * i)  # spans many day blocks
        ta = [T0 + timedelta(hours=7 * i + rng.uniform(-30, 5)) for _ in range(rng.randint(0, 3))]
        tb = [T0 + timedelta(hours=7 * i + rng.uniform(-30, 5)) for _ in range(rng.randint(0, 2))]
        if rng.random() < 0.1:
            ta.append(None)
        if not ta and not tb:
            continue
        batches[b] = [ta, tb]
        rows_a += [(b, t) for t in ta]
        rows_b += [(b, t) for t in tb]
    da = spark.createDataFrame(rows_a, "batch timestamp, t timestamp")
    db = spark.createDataFrame(rows_b, "batch timestamp, t timestamp")
    got = {r.batch: r.watermark for r in replay.batch_watermarks(
        [replay.TimedInput(da, "t", 60), replay.TimedInput(db, "t", 120)]).collect()}
    assert got == _brute_watermarks(batches, [60, 120])


def test_final_watermark_is_smallest(spark):
    da = spark.createDataFrame([(T0, T0 + timedelta(hours=2))], "batch timestamp, t timestamp")
    db = spark.createDataFrame([(T0, T0 + timedelta(hours=1))], "batch timestamp, t timestamp")
    w = spark.range(1).select(replay.final_watermark(
        [replay.TimedInput(da, "t", 60), replay.TimedInput(db, "t", 120)]).alias("w")).first().w
    assert w == T0 + timedelta(minutes=58)


def test_salted_join_equals_plain_join(spark):
    from streamtables.operators.joins import salted_join
    left = spark.createDataFrame(_random_events(3, 200, [1, 2], 600, hot=1) * 2, "k long, lt timestamp")
    right = spark.createDataFrame(_random_events(4, 50, [1, 3], 600, hot=1), "k long, rt timestamp")
    plain = sorted(map(tuple, left.join(right, "k").collect()))
    assert sorted(map(tuple, salted_join(left, right, "k", 5).select("k", "lt", "rt").collect())) == plain


def test_outer_lookup_without_a_skewed_shuffle(spark):
    facts = spark.createDataFrame([(i, i % 3) for i in range(30)] + [(99, None)], "id long, k long")
    dim = spark.createDataFrame([(0, "a"), (1, "b"), (5, "z"), (5, "z2")], "d long, name string")
    cond = facts.k == dim.d
    for how in ("right_outer", "full_outer"):
        fast = enrich(facts, dim, cond, how, keys=("k", "d"))
        plain = facts.join(dim, cond, how)
        assert sorted(map(tuple, fast.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
        assert "BroadcastHashJoin" in fast._jdf.queryExecution().executedPlan().toString()


def test_previous_batch_watermarks_cross_blocks(spark):
    rows = [(T0 + timedelta(hours=h), T0 + timedelta(hours=h - 1)) for h in (1, 5, 23, 25, 26, 49)]
    marks = spark.createDataFrame(rows, "batch timestamp, watermark timestamp")
    got = {r.batch: r.watermark for r in replay.previous_batch_watermarks(marks).collect()}
    want = {}
    prev = None
    for b, w in rows:
        want[b] = prev
        prev = w
    assert got == want
