"""Scripted streams: watermarks, late rows, outer-join timing, restarts."""

from datetime import datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from streamtables.plans import ads, departments, sensors, ticks, words
from streamtables.streaming.sinks import (
    batch_writer, drain, latest_rows, write_stream,
)
from tests.streams import new_dir, write_batch_files, write_text_files

D = datetime(2024, 1, 1)


def hm(h, m, s=0):
    return D.replace(hour=h, minute=m, second=s)


def metric_table(rows):
    return pa.table({"event_time": pa.array([r[0] for r in rows], pa.timestamp("us", tz="UTC")),
                     "name": ["n"] * len(rows), "count": pa.array([r[1] for r in rows], pa.int32())})


LATE_BATCHES = [[(hm(12, 1), 1), (hm(12, 7), 2)], [(hm(12, 30), 4)], [(hm(12, 2), 8)],
                [(hm(12, 3), 16), (hm(12, 21), 32)]]


def _metric_stream(spark, folder):
    schema = "event_time timestamp, name string, count int"
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def tick_table(rows, arrival):
    return pa.table({"stock": ["S"] * len(rows),
                     "tick_time": pa.array([r[0] for r in rows], pa.timestamp("us", tz="UTC")),
                     "price": [float(r[1]) for r in rows],
                     "arrival_time": pa.array([arrival] * len(rows), pa.timestamp("us", tz="UTC"))})


def test_price_peaks_stream_and_replay(spark):
    batches = [tick_table([(hm(10, 5), 10), (hm(10, 40), 12), (hm(11, 10), 11)], hm(11, 11)),
               tick_table([(hm(13, 30), 1)], hm(13, 31))]
    src = new_dir()
    write_batch_files(src, batches)
    schema = "stock string, tick_time timestamp, price double, arrival_time timestamp"
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    out, cp = new_dir(), new_dir()
    drain(write_stream(ticks.peaks_stream(stream), "parquet", checkpoint=cp, path=out,
                       trigger="available_now"))
    want = [(hm(9, 30), 10.0), (hm(10, 0), 12.0), (hm(10, 30), 12.0)]
    assert sorted((r.window_start, r.max_price) for r in spark.read.parquet(out).collect()) == want
    table = spark.read.parquet(src)
    assert sorted((r.window_start, r.max_price) for r in ticks.peaks_replay(table).collect()) == want
    assert ticks.late_tick_audit(table).count() == 0


def test_late_tick_audit_counts_lost_windows(spark):
    rows = [("S", hm(14, 0), 5.0, hm(14, 1)), ("S", hm(11, 50), 7.0, hm(14, 2)),
            ("S", hm(11, 50), 7.0, hm(14, 2)), ("S", hm(12, 10), 8.0, hm(14, 2))]
    df = spark.createDataFrame(rows, "stock string, tick_time timestamp, price double, arrival_time timestamp")
    got = sorted((r.tick_time, r.lost_windows, r.watermark) for r in ticks.late_tick_audit(df).collect())
    # watermark 12:00: the 11:50 tick loses [11:00, 12:00) only; the 12:10 tick loses none.
    assert got == [(hm(11, 50), 1, hm(12, 0)), (hm(11, 50), 1, hm(12, 0))]


def ad_table(rows, arrival, time_col):
    return pa.table({"ad_id": pa.array([r[0] for r in rows], pa.int64()),
                     time_col: pa.array([r[1] for r in rows], pa.timestamp("us", tz="UTC")),
                     "arrival_time": pa.array([arrival] * len(rows), pa.timestamp("us", tz="UTC"))})


IMPS = [[(a, hm(12, 0)) for a in (1, 2, 3, 4)], [(98, hm(13, 0))]]
CLKS = [[(1, hm(12, 0)), (2, hm(12, 1)), (3, hm(12, 1, 1)), (5, hm(12, 0, 30))], [(99, hm(13, 0))]]
EXPECTED = {
    "inner": {(1, 1), (2, 2)},
    "left_outer": {(1, 1), (2, 2), (3, None), (4, None)},
    "right_outer": {(1, 1), (2, 2), (None, 3), (None, 5)},
    "full_outer": {(1, 1), (2, 2), (3, None), (4, None), (None, 3), (None, 5)},
}


def test_attribution_replay_outer_rows(spark):
    imp = spark.createDataFrame([(a, t, hm(12, 0, 5) if t.hour == 12 else hm(13, 0, 5))
                                 for b in IMPS for a, t in b], "ad_id long, impression_time timestamp, arrival_time timestamp")
    clk = spark.createDataFrame([(a, t, hm(12, 1, 5) if t.hour == 12 else hm(13, 0, 5))
                                 for b in CLKS for a, t in b], "ad_id long, click_time timestamp, arrival_time timestamp")
    for how, want in EXPECTED.items():
        got = {(r.impressionAdId, r.clickAdId) for r in ads.attribution_replay(imp, clk, how).collect()}
        assert got == want, how
    semi = {r.impressionAdId for r in ads.attribution_replay(imp, clk, "left_semi").collect()}
    assert semi == {1, 2}


def test_attribution_stream_emits_outer_rows_after_the_watermark(spark):
    isrc, csrc = new_dir(), new_dir()
    write_batch_files(isrc, [ad_table(IMPS[0], hm(12, 0, 5), "impression_time"),
                             ad_table(IMPS[1], hm(13, 0, 5), "impression_time")])
    write_batch_files(csrc, [ad_table(CLKS[0], hm(12, 1, 5), "click_time"),
                             ad_table(CLKS[1], hm(13, 0, 5), "click_time")])
    ischema = "ad_id long, impression_time timestamp, arrival_time timestamp"
    cschema = "ad_id long, click_time timestamp, arrival_time timestamp"
    for how in ("inner", "left_outer", "right_outer", "full_outer", "left_semi"):
        imp = spark.readStream.schema(ischema).option("maxFilesPerTrigger", 1).parquet(isrc)
        clk = spark.readStream.schema(cschema).option("maxFilesPerTrigger", 1).parquet(csrc)
        out, cp = new_dir(), new_dir()
        drain(write_stream(ads.attribution_stream(imp, clk, how), "parquet", checkpoint=cp, path=out,
                           trigger="available_now"))
        rows = spark.read.parquet(out).collect()
        if how == "left_semi":
            assert sorted(r.impressionAdId for r in rows) == [1, 2]
        else:
            assert {(r.impressionAdId, r.clickAdId) for r in rows} == EXPECTED[how], how


def test_department_join_kinds(spark):
    # Id 3 has two names, and nobody works for 40 and 41.
    dim = spark.createDataFrame([("2", "Kiln"), ("3", "Loom"), ("3", "Weaving"), ("40", "Mint"), ("41", None)],
                                "id string, name string")
    ids = spark.createDataFrame([(v, D + timedelta(seconds=v)) for v in (1, 2, 3, 4)], "value long, emitted_at timestamp")
    counts = {how: departments.lookup(ids, dim, how).count()
              for how in ("inner", "left_semi", "left_outer", "right_outer", "full_outer")}
    assert counts == {"inner": 3, "left_semi": 2, "left_outer": 5, "right_outer": 5, "full_outer": 7}


def test_department_csv_keeps_text(spark):
    folder = new_dir()
    write_text_files(folder, {"d.csv": "id,name\n1,Ledger Ops\n5, spaced \n9,\nx7,Odd\n"})
    got = sorted(map(tuple, departments.read_department_csv(spark, folder).collect()))
    assert got == [("1", "Ledger Ops"), ("5", " spaced "), ("9", None), ("x7", "Odd")]
    ids = spark.createDataFrame([(7, D), (9, D), (15, D)], "value long, emitted_at timestamp")
    dim = departments.read_department_csv(spark, folder)
    assert {(r.value, r.name) for r in departments.lookup(ids, dim).collect()} == {(9, None), (15, " spaced ")}


def _sensor_csv_files(n_files):
    files = {}
    for i in range(n_files):
        arrival = f"arrival_time=2024-03-04 00%3A0{i}%3A00"
        lines = [f"{1709510400 + 60 * i + j}.5,dev-{j % 2},0.1,{40 + j},true,0.5,false,0.02,20.5" for j in range(3)]
        lines.append(",,,,,,,,")
        files[f"{arrival}/part-{i}.csv"] = "\n".join(lines) + "\n"
    return files


def test_sensor_landing_one_file_per_batch_survives_restart(spark):
    src = new_dir()
    files = _sensor_csv_files(3)
    items = list(files.items())
    write_text_files(src, dict(items[:2]))
    table, cp = new_dir() + "/t", new_dir()
    sensors.land_sensor_files(spark, src, table, cp, files_per_trigger=1)
    assert spark.read.parquet(table).count() == 8
    write_text_files(src, dict(items[2:]), start=2)
    sensors.land_sensor_files(spark, src, table, cp, files_per_trigger=1)
    sensors.land_sensor_files(spark, src, table, cp, files_per_trigger=1)
    landed = spark.read.parquet(table)
    assert landed.count() == 12
    assert landed.where(F.col("ts").isNull()).count() == 3
    assert landed.select("arrival_time").distinct().count() == 3


def test_sensor_trends_restart_equals_batch(spark):
    src = new_dir()
    items = list(_sensor_csv_files(3).items())
    table, cp = new_dir() + "/t", new_dir()
    write_text_files(src, dict(items[:1]))
    sensors.run_trends(spark, src, table, cp, files_per_trigger=1)
    write_text_files(src, dict(items[1:]), start=1)
    sensors.run_trends(spark, src, table, cp, files_per_trigger=1)
    got = sorted(map(tuple, sensors.current_trends(spark, table).collect()))
    batch = sensors.trends(sensors.read_sensor_files(spark, src, with_arrival=True))
    assert got == sorted(map(tuple, batch.collect()))


def test_replayed_batch_leaves_table_unchanged(spark):
    path = new_dir() + "/t"
    write = batch_writer(path)
    rows = spark.createDataFrame([("d", 1.0)], "device string, v double")
    write(rows, 0)
    write(spark.createDataFrame([("d", 2.0)], "device string, v double"), 1)
    write(spark.createDataFrame([("d", 2.0)], "device string, v double"), 1)
    assert spark.read.parquet(path).count() == 2
    assert [tuple(r) for r in latest_rows(spark, path, ["device"]).collect()] == [("d", 2.0)]


def text_table(lines, start_id):
    return pa.table({"line_id": pa.array(range(start_id, start_id + len(lines)), pa.int64()),
                     "arrival_time": pa.array([D] * len(lines), pa.timestamp("us", tz="UTC")),
                     "value": lines})


def test_word_count_resumes_without_double_counting(spark):
    src = new_dir()
    first, second = ["plum fig fig", "fig"], ["quince plum", "x  y "]
    write_batch_files(src, [text_table(first, 0)])
    schema = "line_id long, arrival_time timestamp, value string"
    records, table, cp = new_dir() + "/r", new_dir() + "/t", new_dir()

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
        drain(words.run_word_count(stream, records, table, cp))

    run()
    write_batch_files(src, [text_table(second, 10)], start=1)
    run()
    got = {r.word: (r["count"], r.value) for r in latest_rows(spark, table, ["word"]).collect()}
    assert {w: c for w, (c, _) in got.items()} == {"plum": 2, "fig": 3, "quince": 1, "x": 1, "": 2, "y": 1}
    import json
    assert all(json.loads(v) == {"word": w, "count": c} for w, (c, v) in got.items())
    sent = spark.read.json(records)
    assert set(sent.columns) == {"value", "batch_id"}


def rating_table(lines):
    return pa.table({"arrival_time": pa.array([D] * len(lines), pa.timestamp("us", tz="UTC")),
                     "value": lines})


def test_fan_out_sends_the_same_rows_to_each_sink(spark):
    from streamtables.streaming.sinks import fan_out
    src = new_dir()
    write_batch_files(src, [text_table(["a b", "b"], 0), text_table(["c"], 5)])
    schema = "line_id long, arrival_time timestamp, value string"
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    outs = [new_dir(), new_dir()]
    queries = fan_out(stream.select("line_id", "value"), [
        {"fmt": "parquet", "checkpoint": new_dir(), "path": outs[0], "trigger": "available_now"},
        {"fmt": "json", "checkpoint": new_dir(), "path": outs[1], "trigger": "available_now"},
    ])
    drain(queries)
    a = sorted(map(tuple, spark.read.parquet(outs[0]).collect()))
    b = sorted((r.line_id, r.value) for r in spark.read.json(outs[1]).collect())
    assert a == b == [(0, "a b"), (1, "b"), (5, "c")]


def test_tick_files_land_one_document_per_file(spark):
    src = new_dir()
    # Two made-up landing files, each one pretty-printed JSON array.
    write_text_files(src, {
        "arrival_time=2024-03-04 00%3A01%3A00/a.json":
            '[\n  {"stock": "ZQX1", "timestamp": "2024-03-04T00:00:30.5Z", "price": 10.25},\n'
            '  {"stock": null, "timestamp": "2024-03-04T00:00:40Z", "price": null}\n]\n',
        "arrival_time=2024-03-04 00%3A02%3A00/b.json":
            '[\n  {"stock": "ÄBC", "timestamp": "2024-03-04T00:01:10Z", "price": -1.0}\n]\n',
    })
    table, cp = new_dir() + "/t", new_dir()
    ticks.land_tick_files(spark, src, table, cp, files_per_trigger=1)
    got = sorted(map(tuple, spark.read.parquet(table).select("stock", "tick_time", "price", "arrival_time")
                     .collect()), key=str)
    assert got == sorted([
        ("ZQX1", datetime(2024, 3, 4, 0, 0, 30, 500000), 10.25, datetime(2024, 3, 4, 0, 1)),
        (None, datetime(2024, 3, 4, 0, 0, 40), None, datetime(2024, 3, 4, 0, 1)),
        ("ÄBC", datetime(2024, 3, 4, 0, 1, 10), -1.0, datetime(2024, 3, 4, 0, 2)),
    ], key=str)


def test_attribution_replay_models_a_real_join_stream(spark):
    import random
    rng = random.Random(8)
    imp_batches, clk_batches, imp_rows, clk_rows = [], [], [], []
    clock = hm(12, 0)
    for i in range(16):
        arrival = hm(13, 0) + timedelta(seconds=10 * i)
        imps, clks = [], []
        for _ in range(rng.randint(1, 3)):
            clock += timedelta(seconds=rng.randint(5, 40))
            t = clock - timedelta(minutes=rng.randint(2, 6)) if rng.random() < 0.25 else clock
            imps.append((rng.randint(1, 3), t))
        for _ in range(rng.randint(0, 3)):
            t = clock - timedelta(seconds=rng.randint(0, 90))
            if rng.random() < 0.25:
                t -= timedelta(minutes=rng.randint(3, 8))
            clks.append((rng.randint(1, 3), t))
        imp_batches.append(ad_table(imps, arrival, "impression_time"))
        clk_batches.append(ad_table(clks, arrival, "click_time"))
        imp_rows += [(a, t, arrival) for a, t in imps]
        clk_rows += [(a, t, arrival) for a, t in clks]
    isrc, csrc = new_dir(), new_dir()
    write_batch_files(isrc, imp_batches)
    write_batch_files(csrc, clk_batches)
    imp = spark.readStream.schema("ad_id long, impression_time timestamp, arrival_time timestamp") \
        .option("maxFilesPerTrigger", 1).parquet(isrc)
    clk = spark.readStream.schema("ad_id long, click_time timestamp, arrival_time timestamp") \
        .option("maxFilesPerTrigger", 1).parquet(csrc)
    out, cp = new_dir(), new_dir()
    drain(write_stream(ads.attribution_stream(imp, clk, "inner"), "parquet", checkpoint=cp, path=out,
                       trigger="available_now"))
    streamed = sorted(map(tuple, spark.read.parquet(out).select(*ads.PAIR_COLUMNS).collect()))
    idf = spark.createDataFrame(imp_rows, "ad_id long, impression_time timestamp, arrival_time timestamp")
    cdf = spark.createDataFrame(clk_rows, "ad_id long, click_time timestamp, arrival_time timestamp")
    replayed = sorted(map(tuple, ads.attribution_replay(idf, cdf, "inner", late_by="previous").collect()))
    assert streamed == replayed
    every_pair = sorted((a, t, b, u) for a, t, _ in imp_rows for b, u, _ in clk_rows
                        if a == b and t <= u <= t + timedelta(minutes=1))
    assert len(replayed) < len(every_pair)  # some rows were late and dropped


def test_peaks_replay_models_a_real_append_stream(spark):
    import random
    rng = random.Random(21)
    files, rows = [], []
    clock = hm(0, 0)
    for i in range(14):
        arrival = clock + timedelta(minutes=1)
        batch = []
        for _ in range(rng.randint(1, 3)):
            clock += timedelta(minutes=rng.randint(10, 50))
            t = clock - timedelta(hours=rng.uniform(1.5, 4)) if rng.random() < 0.3 else clock
            batch.append((t, round(rng.uniform(1, 100), 2)))
        files.append(tick_table(batch, arrival))
        rows += [("S", t, p, arrival) for t, p in batch]
    src = new_dir()
    write_batch_files(src, files)
    schema = "stock string, tick_time timestamp, price double, arrival_time timestamp"
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    out, cp = new_dir(), new_dir()
    drain(write_stream(ticks.peaks_stream(stream), "parquet", checkpoint=cp, path=out,
                       trigger="available_now"))
    streamed = sorted(map(tuple, spark.read.parquet(out).select(*ticks.PEAK_COLUMNS).collect()))
    table = spark.createDataFrame(rows, schema)
    replayed = sorted(map(tuple, ticks.peaks_replay(table, late_by="previous").collect()))
    assert streamed == replayed
    assert ticks.late_tick_audit(table).count() > 0  # the input does have late ticks


def topic_table(rows):
    return pa.table({
        "topic": pa.array([r[0] for r in rows], pa.string()),
        "partition_id": pa.array([r[1] for r in rows], pa.int32()),
        "record_offset": pa.array([r[2] for r in rows], pa.int64()),
        "record_time": pa.array([r[3] for r in rows], pa.timestamp("us", tz="UTC")),
        "record_key": pa.array([r[4] for r in rows], pa.binary()),
        "value": pa.array([r[5] for r in rows], pa.binary()),
    })


def test_topic_landing_is_exactly_once_across_restarts(spark):
    from streamtables.plans import transactions
    # Made-up broker records, one redelivered with a new offset.
    first = [("metrics", 0, 0, hm(23, 59, 59), None, b'{"name": "a"}'),
             ("transactions", 1, 0, hm(12, 0), b"u1", b'{"user_id": "u1"}')]
    second = [("transactions", 1, 1, D + timedelta(days=1), b"u1", b'{"user_id": "u1"}')]
    src = new_dir()
    write_batch_files(src, [topic_table(first)])
    schema = spark.read.parquet(src).schema
    table, cp = new_dir() + "/t", new_dir()

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
        drain(transactions.land_topics(stream, table, cp))

    run()
    write_batch_files(src, [topic_table(second)], start=1)
    run()
    run()
    landed = spark.read.parquet(table)
    assert landed.count() == 3
    days = {(r.topic, str(r.record_date)) for r in landed.collect()}
    assert days == {("metrics", "2024-01-01"), ("transactions", "2024-01-01"), ("transactions", "2024-01-02")}


def test_stream_table_reads_single_files_and_folders(spark):
    from streamtables.sources.tables import stream_table
    root = new_dir()
    spark.range(10).repartition(3).write.parquet(root + "/many.parquet")
    pa_table = pa.table({"id": pa.array(range(5), pa.int64())})
    import pyarrow.parquet as pq
    pq.write_table(pa_table, root + "/one.parquet")
    for name, n in (("many", 10), ("one", 5)):
        out, cp = new_dir(), new_dir()
        drain(write_stream(stream_table(spark, root, name, files_per_trigger=1), "parquet",
                           checkpoint=cp, path=out, trigger="available_now"))
        assert spark.read.parquet(out).count() == n


def test_live_peak_job_over_tick_files_resumes(spark):
    src = new_dir()
    files = {
        "arrival_time=2024-01-01 11%3A11%3A00/a.json":
            '[{"stock": "S", "timestamp": "2024-01-01T10:05:00Z", "price": 10},'
            ' {"stock": "S", "timestamp": "2024-01-01T10:40:00Z", "price": 12},'
            ' {"stock": "S", "timestamp": "2024-01-01T11:10:00Z", "price": 11}]',
        "arrival_time=2024-01-01 13%3A31%3A00/b.json":
            '[{"stock": "S", "timestamp": "2024-01-01T13:30:00Z", "price": 1}]',
    }
    items = list(files.items())
    table, cp = new_dir() + "/t", new_dir()
    write_text_files(src, dict(items[:1]))
    ticks.run_price_peaks(spark, src, table, cp)
    write_text_files(src, dict(items[1:]), start=1)
    ticks.run_price_peaks(spark, src, table, cp)
    got = sorted((r.window_start, r.max_price) for r in spark.read.parquet(table).collect())
    assert got == [(hm(9, 30), 10.0), (hm(10, 0), 12.0), (hm(10, 30), 12.0)]


def test_attribution_job_resumes_join_state(spark):
    ischema = "ad_id long, impression_time timestamp, arrival_time timestamp"
    cschema = "ad_id long, click_time timestamp, arrival_time timestamp"
    isrc, csrc = new_dir(), new_dir()
    table, cp = new_dir() + "/t", new_dir()

    def run():
        imp = spark.readStream.schema(ischema).option("maxFilesPerTrigger", 1).parquet(isrc)
        clk = spark.readStream.schema(cschema).option("maxFilesPerTrigger", 1).parquet(csrc)
        ads.run_attribution(imp, clk, table, cp, how="left_outer")

    write_batch_files(isrc, [ad_table(IMPS[0], hm(12, 0, 5), "impression_time")])
    write_batch_files(csrc, [ad_table(CLKS[0], hm(12, 1, 5), "click_time")])
    run()
    assert {(r.impressionAdId, r.clickAdId) for r in spark.read.parquet(table).collect()} == EXPECTED["inner"]
    write_batch_files(isrc, [ad_table(IMPS[1], hm(13, 0, 5), "impression_time")], start=1)
    write_batch_files(csrc, [ad_table(CLKS[1], hm(13, 0, 5), "click_time")], start=1)
    run()
    got = [(r.impressionAdId, r.clickAdId) for r in spark.read.parquet(table).collect()]
    assert sorted(got, key=str) == sorted(EXPECTED["left_outer"], key=str)


def test_live_smoke_peak_job_resumes(spark):
    def csv_file(hour, minute, smoke):
        arrival = f"arrival_time=2024-03-04 {hour:02d}%3A{minute:02d}%3A00"
        ts = 1709510400 + hour * 3600 + minute * 60 - 30
        return {f"{arrival}/part.csv": f"{ts}.0,d1,0.1,50.0,true,0.5,false,{smoke},20.0\n"}
    src = new_dir()
    table, cp = new_dir() + "/t", new_dir()
    write_text_files(src, csv_file(0, 10, 0.2) | csv_file(0, 40, 0.9))
    sensors.run_smoke_peaks(spark, src, table, cp, files_per_trigger=1)
    write_text_files(src, csv_file(3, 30, 0.1), start=2)
    sensors.run_smoke_peaks(spark, src, table, cp, files_per_trigger=1)
    got = [(r.device, r.window_start, r.max_smoke, r.readings) for r in spark.read.parquet(table).collect()]
    assert got == [("d1", datetime(2024, 3, 4, 0, 0), 0.9, 2)]


def stored_ads(spark, imps, clks):
    """Both tables, every row arriving at its event time (or at noon without one)."""
    return [spark.createDataFrame([(a, t, t or hm(12, 0)) for a, t in rows],
                                  f"ad_id long, {time} timestamp, arrival_time timestamp")
            for rows, time in ((imps, "impression_time"), (clks, "click_time"))]


def test_history_is_matched_across_time_buckets(spark):
    # Clicks just before, at and after the start of a ten-minute bucket; repeated rows, and rows without ad or time.
    imps = [(1, hm(12, 9, s)) for s in (0, 30, 30, 59)] + [
        (1, hm(12, 10)), (2, hm(12, 9, 30)), (3, hm(12, 30)), (None, hm(12, 10)), (1, None)]
    clks = [(1, hm(12, 9, 59)), (1, hm(12, 10)), (1, hm(12, 10)), (1, hm(12, 10, 30)), (1, hm(12, 11, 1)),
            (3, hm(12, 29)), (None, hm(12, 10)), (1, None)]
    work = new_dir()
    got = ads.attribute_history(*stored_ads(spark, imps, clks), work, "inner").collect()
    want = [(a, t, b, u) for a, t in imps for b, u in clks
            if a and a == b and t and u and t <= u <= t + timedelta(minutes=1)]
    assert sorted(map(tuple, got)) == sorted(want)
    # Ad 2 has no click and ad 3 only an earlier one: their impressions do not enter the join's state.
    landed = spark.read.parquet(f"{work}/files/*").where("side = 'impression'")
    assert {r.ad_id for r in landed.collect()} == {1}


def test_history_lists_each_clicked_impression_once_per_copy(spark):
    # The clicks at 12:10:10 reach two time buckets, with clicked impressions in both.
    imps = [(1, hm(12, 9, 30)), (1, hm(12, 9, 30)), (1, hm(12, 10)), (1, hm(12, 10, 30)), (2, hm(12, 10)),
            (None, hm(12, 10))]
    clks = [(1, hm(12, 10, 10)), (1, hm(12, 10, 10)), (1, hm(12, 9, 40)), (None, hm(12, 10))]
    work = new_dir()
    got = ads.attribute_history(*stored_ads(spark, imps, clks), work, "left_semi").collect()
    assert sorted(map(tuple, got)) == [(1, hm(12, 9, 30)), (1, hm(12, 9, 30)), (1, hm(12, 10))]
    landed = spark.read.parquet(f"{work}/files/*").where("side = 'impression'")
    assert {r.ad_id for r in landed.collect()} == {1}  # ad 2 has no click to wait for


def test_history_without_clicks_has_no_matches(spark):
    got = ads.attribute_history(*stored_ads(spark, [(1, hm(12, 0)), (1, hm(12, 5))], []), new_dir(), "inner")
    assert got.columns == ads.PAIR_COLUMNS and got.count() == 0


def test_time_buckets_need_a_join_without_unmatched_right_rows(spark):
    imp, clk = stored_ads(spark, [(1, hm(12, 0))], [(1, hm(12, 0))])
    for how in ("right_outer", "full_outer"):
        with pytest.raises(ValueError, match="time buckets"):
            ads.attribution_stream(imp, clk, how, bucket_seconds=600)
