"""Tables kept by streams: merging by part, first records, last readings, landing and ordered replay."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from streamtables.plans import clicks, sensors, transactions
from streamtables.sources.replays import land_in_order, replay_files
from streamtables.streaming.merges import current_rows, hash_part, merge_writer
from streamtables.streaming.sinks import batch_writer, drain, latest_rows, write_each_batch
from tests.streams import new_dir, write_text_files

DAY = datetime(2024, 3, 4, tzinfo=timezone.utc)
KEYED = "k string, v int, day int"


def test_merge_rewrites_only_touched_parts(spark):
    path = new_dir()
    write = merge_writer(path, ["k"], F.col("day"))
    batches = [[("a", 1, 1), ("b", 1, 1), ("c", 1, 2), (None, 1, 2)], [("a", 2, 1), ("d", 2, 3)], [], [(None, 4, 2)]]
    for batch_id, rows in enumerate(batches):
        write(spark.createDataFrame(rows, KEYED), batch_id)
        write(spark.createDataFrame(rows, KEYED), batch_id)  # as after a failure
    want = {("a", 2, 1), ("b", 1, 1), ("c", 1, 2), (None, 4, 2), ("d", 2, 3)}
    got = current_rows(spark, path, KEYED)
    assert {tuple(r) for r in got.collect()} == want and got.count() == len(want)
    versions = spark.read.parquet(f"{path}/versions").where("batch_id = 3").collect()
    assert {r.part: r.batch for r in versions} == {1: 1, 2: 3, 3: 1}


def test_merged_table_without_rows(spark):
    path = new_dir()
    merge_writer(path, ["k"], hash_part(["k"], 4))(spark.createDataFrame([], KEYED), 0)
    assert current_rows(spark, path, KEYED).collect() == []


def test_empty_batches_leave_a_readable_table(spark):
    path = new_dir()
    write = batch_writer(path)
    write(spark.createDataFrame([], KEYED), 0)
    assert latest_rows(spark, path, ["k"]).count() == 0
    write(spark.createDataFrame([("a", 1, 1)], KEYED), 1)
    write(spark.createDataFrame([], KEYED), 1)  # replayed, and empty by now
    assert latest_rows(spark, path, ["k"]).count() == 0


def records(spark, rows):
    """Made-up transaction records: (partition, offset, minute, id, user)."""
    return spark.createDataFrame([(p, o, i, None, u, None, None, DAY + timedelta(minutes=m)) for p, o, m, i, u in rows],
                                 "partition_id int, record_offset long, transaction_id long, card_id string, user_id string, "
                                 "purchase_id long, store_id long, event_timestamp timestamp")


def test_transactions_are_written_once(spark):
    source, out = new_dir(), new_dir()
    first = [(0, 1, 10, 1, "u1"), (1, 1, 10, 1, "other"), (0, 2, 11, 2, None), (0, 3, 12, None, "u3")]
    later = [(0, 4, 20, 1, "changed"), (0, 5, 21, 2, "known by now"), (0, 6, 22, 3, "u3"), (0, 6, 22, 3, "u3"), (1, 2, 5, 2, "slow partition")]
    for part in (first, [*first, *later], later):  # each start also gets what was delivered before
        records(spark, part).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(records(spark, []).schema).parquet(source)
        drain(transactions.run_unique_transactions(stream, f"{out}/table", f"{out}/quarantine", f"{out}/checkpoint"))
    kept = latest_rows(spark, f"{out}/table", ["transaction_id"])
    assert {r.transaction_id: r.user_id for r in kept.collect()} == {1: "u1", 2: "slow partition", 3: "u3"}
    written = {r.transaction_id: r.n for r in spark.read.parquet(f"{out}/table").groupBy("transaction_id").agg(F.count("*").alias("n")).collect()}
    assert written == {1: 1, 2: 2, 3: 1}  # only the record that turned out to be earlier is written on top
    assert {r.record_offset for r in spark.read.parquet(f"{out}/quarantine").collect()} == {3}


def test_status_keeps_the_last_known_values(spark):
    source, out = new_dir(), new_dir()
    schema = "ts double, device string, co double, humidity double, light boolean, lpg double, motion boolean, smoke double, temp double, arrival_time timestamp"
    row = lambda ts, device, co=None, light=None, temp=None, late=0: (ts, device, co, None, light, None, None, None, temp, DAY + timedelta(minutes=late))
    parts = [[row(100.0, "a", co=1.0, light=True), row(50.0, "a", temp=7.0), row(None, "a", co=9.0), row(float("inf"), "a", co=9.0)],
             [row(200.0, "a", light=False), row(90.0, "a", co=5.0, temp=8.0), row(1.0, None, co=2.0)],          # nulls hide nothing
             [row(200.0, "a", light=True), row(100.0, "a", co=0.5, late=1), row(100.0, "a", co=0.7, late=1)]]    # ties
    for part in parts:
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(schema).parquet(source)
        drain(sensors.run_last_readings(stream, f"{out}/table", f"{out}/checkpoint"))
    got = {r.device: (r.last_seen.timestamp(), r.co, r.light, r.temp, r.smoke) for r in current_rows(spark, f"{out}/table", sensors.STATUS_SCHEMA).collect()}
    assert got == {"a": (200.0, 0.7, True, 8.0, None), None: (1.0, 2.0, None, None, None)}


def test_click_lines_land_once_over_restarts(spark):
    source, out = new_dir(), new_dir()
    files = {f"file_time=2024-03-04 0{hour}%3A00%3A00/part": text for hour, text in enumerate(["a#b\n\na#b\n", " x \r\ny\rz", "é\t#\n"])}
    for place, (name, text) in enumerate(files.items()):
        write_text_files(source, {name: text}, start=place)
        for _ in range(2):
            clicks.land_click_files(spark, source, f"{out}/table", f"{out}/checkpoint")
    got = sorted((r.file_time.astimezone(timezone.utc).hour, r.value) for r in spark.read.parquet(f"{out}/table").collect())
    assert got == [(0, ""), (0, "a#b"), (0, "a#b"), (1, " x "), (1, "y"), (1, "z"), (2, "é\t#")]


def test_replay_keeps_arrival_order(spark):
    folder, seen = new_dir(), []
    rows = spark.range(1000).select("id", F.timestamp_seconds(F.pmod(F.xxhash64("id"), F.lit(100))).alias("arrival_time"))
    land_in_order(rows.repartition(7), folder, "arrival_time", 10)

    def collect(batch, batch_id):
        seen.append([r.arrival_time for r in batch.collect()])

    drain(write_each_batch(replay_files(spark, folder, rows.schema, 2), collect, checkpoint=new_dir(), mode="append", trigger="available_now"))
    assert len(seen) >= 4 and sum(map(len, seen)) == 1000
    assert all(max(a) < min(b) for a, b in zip(seen, seen[1:]))
