"""Device telemetry: profiles, window trends, peaks and delivery.

Readings carry ``ts`` as fractional epoch seconds; every job turns it into
a UTC instant to the microsecond. Readings arrive as headerless CSV files
with a positional nine-column schema, one file every few minutes; the
streaming jobs read such a directory one file per batch, and take each
file's ``arrival_time`` from its ``arrival_time=...`` folder.

A device can send a large share of all readings; every aggregate here is a
built-in one, so the hot device is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtables.functions.parse import epoch_seconds_to_timestamp
from streamtables.operators.aggregates import aggregate, numeric_profile
from streamtables.operators.records import encode_json
from streamtables.operators.windows import windowed
from streamtables.session import run_folder
from streamtables.sources.files import read_files
from streamtables.sources.replays import replay_in_order
from streamtables.sources.tables import read_table, stream_table
from streamtables.streaming import replay
from streamtables.streaming.merges import current_rows, day_part, hash_part, merge_stream
from streamtables.streaming.sinks import drain, latest_rows, write_batches, write_stream

# The positional CSV schema of a reading, in file column order.
CSV_SCHEMA = T.StructType([
    T.StructField("ts", T.DoubleType()),
    T.StructField("device", T.StringType()),
    T.StructField("co", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("light", T.BooleanType()),
    T.StructField("lpg", T.DoubleType()),
    T.StructField("motion", T.BooleanType()),
    T.StructField("smoke", T.DoubleType()),
    T.StructField("temp", T.DoubleType()),
])
MEASURES = ["co", "humidity", "lpg", "smoke", "temp"]
TREND_COLUMNS = ["device", "window_start", "window_end", "humidity_avg", "lpg_avg"]
UPSERT_SCHEMA = ("device string, window_start timestamp, window_end timestamp, humidity_avg double, lpg_avg double, "
                 "updated_batch timestamp")


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


def with_instant(readings: DataFrame) -> DataFrame:
    """Replace epoch-second ``ts`` by a UTC instant."""
    return readings.withColumn("ts", epoch_seconds_to_timestamp("ts"))


# ---------------------------------------------------------------- batch profiles

def numeric_device_profile(readings: DataFrame) -> DataFrame:
    """min, max, sum and mean of every numeric measure per device."""
    return numeric_profile(readings.select("device", *MEASURES), ["device"])


def sensor_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device, min/max/sum/mean of co, humidity, lpg, smoke and temp;
    the time, flag and text columns are not profiled."""
    return numeric_device_profile(_readings(spark, data_dir))


def grand_total(readings: DataFrame) -> DataFrame:
    """One row over the whole history."""
    timed = with_instant(readings)
    return aggregate(timed, [], {
        "readings": F.count(F.lit(1)),
        "devices": F.count_distinct("device"),
        "first_ts": F.min("ts"),
        "last_ts": F.max("ts"),
        "humidity_avg": F.avg("humidity"),
        "lpg_avg": F.avg("lpg"),
    })


def sensor_grand_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row over the whole sensor history: readings, devices, time span, mean humidity and LPG."""
    return grand_total(_readings(spark, data_dir))


SUMMARY_VIEW = "sensor_device_humidity"
SUMMARY_SQL = f"SELECT device, readings, humidity_avg FROM {SUMMARY_VIEW}"


def publish_summary(readings: DataFrame, view: str = SUMMARY_VIEW) -> DataFrame:
    """Readings and mean humidity per device, cached and registered as a view.

    Publishing again first releases the cache of the view it replaces; the
    caller releases the last one (``spark.catalog.uncacheTable(view)``).
    """
    spark = readings.sparkSession
    if spark.catalog.tableExists(view):
        spark.catalog.uncacheTable(view)
    summary = aggregate(readings, ["device"], {
        "readings": F.count(F.lit(1)),
        "humidity_avg": F.avg("humidity"),
    }).cache()
    summary.createOrReplaceTempView(view)
    return summary


def sensor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-device profile published as a cached view and answered with SQL."""
    publish_summary(_readings(spark, data_dir))
    return spark.sql(SUMMARY_SQL)


def encode_readings(readings: DataFrame) -> DataFrame:
    """Each reading as one JSON object text; null columns are left out."""
    cols = ["ts", "device", "co", "humidity", "light", "lpg", "motion", "smoke", "temp", "arrival_time"]
    return encode_json(readings, [c for c in cols if c in readings.columns])


def encode_sensor_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading as one JSON message value."""
    return encode_readings(_readings(spark, data_dir))


# ---------------------------------------------------------------- windows

def trends(readings: DataFrame, *, size: str = "2 hours", delay: str | None = None) -> DataFrame:
    """Mean humidity and LPG per device and window of the reading time.

    ``readings.ts`` is an instant. No watermark by default: late readings
    always count and windows never close (state grows with the number of
    windows; pass ``delay`` to bound it).
    """
    timed = readings.where(F.col("ts").isNotNull())
    out = windowed(timed, "ts", size, ["device"],
                   {"humidity_avg": F.avg("humidity"), "lpg_avg": F.avg("lpg")}, delay=delay)
    return out.select(*TREND_COLUMNS)


def sensor_window_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean humidity and LPG per device and 2-hour window over the stored
    history, as one batch job (the backfill of the trend stream)."""
    return trends(with_instant(_readings(spark, data_dir)))


def window_profile(readings: DataFrame, size: str = "2 hours") -> DataFrame:
    """Readings, temperature range, peak smoke, motion events and the share of
    lit readings per device and window."""
    timed = with_instant(readings).where(F.col("ts").isNotNull())
    lit = F.col("light").cast("int")
    out = windowed(timed, "ts", size, ["device"], {
        "readings": F.count(F.lit(1)),
        "temp_min": F.min("temp"),
        "temp_max": F.max("temp"),
        "smoke_max": F.max("smoke"),
        "motion_events": F.count(F.when(F.col("motion"), 1)),
        "light_share": F.try_divide(F.sum(lit), F.count(lit)),
    })
    return out.select("device", "window_start", "window_end", "readings", "temp_min",
                      "temp_max", "smoke_max", "motion_events", "light_share")


def device_window_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings, temperature range, peak smoke, motion events and lit share per device and 2 hours."""
    return window_profile(_readings(spark, data_dir))


SMOKE_COLUMNS = ["device", "window_start", "window_end", "max_smoke", "readings"]


def smoke_peaks_stream(readings: DataFrame, *, size: str = "1 hour", delay: str = "2 hours") -> DataFrame:
    """Streaming form: highest smoke and readings per device and hour, with a
    watermark; in append mode each window is written once when it closes."""
    timed = readings.where(F.col("ts").isNotNull())
    out = windowed(timed, "ts", size, ["device"],
                   {"max_smoke": F.max("smoke"), "readings": F.count(F.lit(1))}, delay=delay)
    return out.select(*SMOKE_COLUMNS)


def timely_readings(readings: DataFrame, size_seconds: int = 3600, delay_seconds: int = 7200) -> DataFrame:
    """Readings that a live job with one file a batch counts.

    A reading is dropped when its window ends at or before its batch's
    watermark: the greatest reading time of earlier files minus the delay.
    """
    timed = (with_instant(readings).where(F.col("ts").isNotNull())
             .withColumn("batch", replay.batch_by_arrival("arrival_time", None)))
    marks, _ = replay.watermarks([replay.TimedInput(timed, "ts", delay_seconds)])
    end = F.window("ts", f"{size_seconds} seconds")["end"]
    return (replay.tag_watermark(timed, marks).withColumn("__end", end)
            .where(F.col("watermark").isNull() | (F.col("__end") > F.col("watermark"))).drop("__end", "watermark", "batch"))


def smoke_peak_history(readings: DataFrame, work: str, *, files: int = 3) -> DataFrame:
    """Run the live peak job over stored readings and return the table it wrote.

    Live, every file is a batch. Readings that are late by those batches are
    dropped first; the others are replayed in ``files`` stretches of arrival
    time. ``work`` holds the table and the checkpoint to resume from.
    """
    timely = timely_readings(readings.select("ts", "device", "smoke", "arrival_time"))
    stream = replay_in_order(timely, f"{work}/files", "arrival_time", files)
    drain(write_stream(smoke_peaks_stream(stream), "parquet", checkpoint=f"{work}/checkpoint", path=f"{work}/table",
                       trigger="available_now"))
    return readings.sparkSession.read.parquet(f"{work}/table")


def smoke_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly smoke peaks per device from the watermarked stream, each window emitted once it closes."""
    return smoke_peak_history(_readings(spark, data_dir), run_folder(spark, "smoke_peaks"))


ALARM_COLUMNS = ["device", "ts", "smoke", "usual_smoke"]


def alarms(readings: DataFrame, *, times: float = 5.0, before_seconds: int = 3600) -> DataFrame:
    """Readings whose smoke is more than ``times`` the device's mean over the time before.

    Readings equal in device and time count as one, with the greatest smoke.
    A device's readings are cut into blocks as long as that time, so a device
    that sends a large share of all rows is spread over many tasks. The time
    before a reading is the end of the block before and the start of its own.
    Both are running sums, one back and one forth in time, so each reading is
    added twice, however many the device sends in that time.
    """
    finite = (F.abs("ts") < float("inf")) & (F.abs("smoke") < float("inf"))
    span = before_seconds * 1_000_000
    rows = (with_instant(readings.where(finite)).groupBy("device", "ts").agg(F.max("smoke").alias("smoke"))
            .withColumn("at", F.unix_micros("ts")).withColumn("own", F.floor(F.col("at") / F.lit(span)))
            .withColumn("ahead", F.explode(F.array(F.lit(0), F.lit(1))))
            .withColumn("block", F.col("own") + F.col("ahead")).withColumn("at", F.col("at") + F.col("ahead") * span))
    # Readings of the block before are moved ahead by the whole time: those not before a reading still count for it.
    block = Window.partitionBy("device", "block")
    started = block.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    ending = block.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    part = lambda ahead, over: [f(F.when(F.col("ahead") == ahead, F.col("smoke"))).over(over) for f in (F.sum, F.count)]
    (own_sum, own_count), (last_sum, last_count) = part(0, started), part(1, ending)
    sums = rows.select("*", own_sum.alias("s0"), own_count.alias("n0"), last_sum.alias("s1"), last_count.alias("n1"))
    usual = F.try_divide(F.coalesce("s0", F.lit(0.0)) + F.coalesce("s1", F.lit(0.0)), F.col("n0") + F.col("n1"))
    return (sums.where("ahead = 0").withColumn("usual_smoke", usual)
            .where(F.col("smoke") > times * F.col("usual_smoke")).select(*ALARM_COLUMNS))


def smoke_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with far more smoke than the same device measured in the hour before."""
    return alarms(_readings(spark, data_dir))


# ---------------------------------------------------------------- file streams

def read_sensor_files(spark: SparkSession, path: str, *, streaming: bool = False,
                      files_per_trigger: int | None = None, with_arrival: bool = False) -> DataFrame:
    """Headerless sensor CSV files by position, ``ts`` as a UTC instant.

    ``with_arrival`` also reads ``arrival_time`` from the files'
    ``arrival_time=...`` folder names.
    """
    schema = CSV_SCHEMA
    if with_arrival:
        schema = T.StructType(CSV_SCHEMA.fields + [T.StructField("arrival_time", T.TimestampType())])
    raw = read_files(spark, path, "csv", schema, streaming=streaming, header=False,
                     files_per_trigger=files_per_trigger)
    return with_instant(raw)


def land_sensor_files(spark: SparkSession, source: str, table: str, checkpoint: str, *,
                      files_per_trigger: int = 1) -> None:
    """Append every reading of a CSV directory to a Parquet table, one file per
    batch; rerunning with the same checkpoint takes only new files."""
    stream = read_sensor_files(spark, source, streaming=True, files_per_trigger=files_per_trigger,
                               with_arrival=True)
    drain(write_stream(stream, "parquet", mode="append", checkpoint=checkpoint, path=table,
                       trigger="available_now"))


def run_trends(spark: SparkSession, source: str, table: str, checkpoint: str, *,
               files_per_trigger: int = 1) -> None:
    """Window trends of a CSV directory in update mode; each batch's changed
    windows are stored under its batch id. Rerunning with the same
    checkpoint resumes offsets and state and takes only new files."""
    stream = read_sensor_files(spark, source, streaming=True, files_per_trigger=files_per_trigger,
                               with_arrival=True)
    drain(write_batches(trends(stream), table, checkpoint=checkpoint, mode="update",
                        trigger="available_now"))


def run_smoke_peaks(spark: SparkSession, source: str, table: str, checkpoint: str, *,
                    files_per_trigger: int = 1) -> None:
    """The live smoke-peak job over a CSV directory: 2-hour watermark,
    append mode, each closed (device, hour) written once to a Parquet table."""
    stream = read_sensor_files(spark, source, streaming=True, files_per_trigger=files_per_trigger,
                               with_arrival=True)
    drain(write_stream(smoke_peaks_stream(stream), "parquet", mode="append", checkpoint=checkpoint,
                       path=table, trigger="available_now"))


def current_trends(spark: SparkSession, table: str) -> DataFrame:
    """The latest stored update of every (device, window)."""
    return latest_rows(spark, table, ["device", "window_start"]).select(*TREND_COLUMNS)


def run_trend_upserts(spark: SparkSession, source: str, table: str, checkpoint: str, *,
                      files_per_trigger: int = 1) -> None:
    """Merge each batch's changed windows into a table keyed by (device, window).

    The table's parts are days, so a batch rewrites only the days whose
    windows it changed.

    ``updated_batch`` is the arrival time of the newest file that touched the
    window; it is part of the aggregate state, so it does not depend on the
    order in which files are taken.
    """
    stream = read_sensor_files(spark, source, streaming=True, files_per_trigger=files_per_trigger,
                               with_arrival=True)
    timed = stream.where(F.col("ts").isNotNull())
    out = windowed(timed, "ts", "2 hours", ["device"], {
        "humidity_avg": F.avg("humidity"), "lpg_avg": F.avg("lpg"),
        "updated_batch": F.max("arrival_time")})
    drain(merge_stream(out.select(*TREND_COLUMNS, "updated_batch"), table, ["device", "window_start"],
                       day_part("window_start"), checkpoint=checkpoint, trigger="available_now"))


def current_upserts(spark: SparkSession, table: str) -> DataFrame:
    """The merged table after its newest batch."""
    return current_rows(spark, table, UPSERT_SCHEMA)


# ---------------------------------------------------------------- status board

STATUS_MEASURES = ["co", "humidity", "light", "lpg", "motion", "smoke", "temp"]
STATUS_SCHEMA = "device string, last_seen timestamp, " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in sorted(CSV_SCHEMA, key=lambda f: f.name) if f.name in STATUS_MEASURES)


def last_readings(readings: DataFrame) -> DataFrame:
    """Each device's newest reading time and the last known value of every measure.

    A measure's value is its newest one that is not null, so one row may
    combine several readings. Of equally old values the one that arrived last
    counts, then the largest. Readings without a finite ``ts`` are left out.
    """
    timed = readings.where(F.abs("ts") < float("inf"))
    last = [F.max(F.when(F.col(m).isNotNull(), F.struct("ts", "arrival_time", m)))[m].alias(m) for m in STATUS_MEASURES]
    return (timed.groupBy("device").agg(F.max("ts").alias("last_seen"), *last)
            .withColumn("last_seen", epoch_seconds_to_timestamp("last_seen")))


def run_last_readings(readings: DataFrame, table: str, checkpoint: str, *, trigger: str | None = "available_now"):
    """Keep the status table current: after each batch the devices in it have their new row. Returns the query."""
    return merge_stream(last_readings(readings), table, ["device"], hash_part(["device"], 8), checkpoint=checkpoint, trigger=trigger)


def device_last_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per device with its last known value of every measure, kept from the stream of readings."""
    work = new_work(spark, "device_last_readings")
    drain(run_last_readings(stream_table(spark, data_dir, "sensor_readings"), work["table"], work["checkpoint"]))
    return current_rows(spark, work["table"], STATUS_SCHEMA)


def new_work(spark: SparkSession, job: str) -> dict:
    """Fresh checkpoint and table folders for one run of a sensor stream."""
    work = run_folder(spark, job)
    return {"table": f"{work}/table", "checkpoint": f"{work}/checkpoint"}


# Reference SQL (DuckDB) over a view named sensor_readings.
SMOKE_ALARMS_SQL = """
WITH r AS (SELECT device, make_timestamp(CAST(round(ts * 1000000) AS BIGINT)) AS ts, max(smoke) AS smoke
           FROM sensor_readings WHERE isfinite(ts) AND isfinite(smoke) GROUP BY ALL)
SELECT * FROM (SELECT device, ts, smoke, avg(smoke) OVER (PARTITION BY device ORDER BY ts
                 RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS usual_smoke FROM r)
WHERE smoke > 5 * usual_smoke
"""

DEVICE_LAST_READINGS_SQL = "WITH r AS (SELECT * FROM sensor_readings WHERE isfinite(ts)) SELECT device, " + \
    "make_timestamp(CAST(round(max(ts) * 1000000) AS BIGINT)) AS last_seen, " + ", ".join(
        f"max({{'t': ts, 'a': arrival_time, 'v': {m}}}) FILTER (WHERE {m} IS NOT NULL).v AS {m}" for m in STATUS_MEASURES) + \
    " FROM r GROUP BY device"

SENSOR_NUMERIC_PROFILE_SQL = "SELECT device, " + ", ".join(
    f"min({m}) AS {m}_min, max({m}) AS {m}_max, sum({m}) AS {m}_sum, avg({m}) AS {m}_avg"
    for m in MEASURES) + " FROM sensor_readings GROUP BY device"

SENSOR_GRAND_TOTAL_SQL = """
SELECT count(*) AS readings, count(DISTINCT device) AS devices,
       make_timestamp(CAST(round(min(ts) * 1000000) AS BIGINT)) AS first_ts,
       make_timestamp(CAST(round(max(ts) * 1000000) AS BIGINT)) AS last_ts,
       avg(humidity) AS humidity_avg, avg(lpg) AS lpg_avg
FROM sensor_readings
"""

SENSOR_SUMMARY_SQL = """
SELECT device, count(*) AS readings, avg(humidity) AS humidity_avg
FROM sensor_readings GROUP BY device
"""

_TS = "make_timestamp(CAST(round(ts * 1000000) AS BIGINT))"


DEVICE_WINDOW_PROFILE_SQL = f"""
SELECT device, time_bucket(INTERVAL 2 HOUR, {_TS}, TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL 2 HOUR, {_TS}, TIMESTAMP '1970-01-01') + INTERVAL 2 HOUR AS window_end,
       count(*) AS readings, min(temp) AS temp_min, max(temp) AS temp_max, max(smoke) AS smoke_max,
       count(*) FILTER (WHERE motion) AS motion_events,
       CAST(count(*) FILTER (WHERE light) AS DOUBLE) / nullif(count(light), 0) AS light_share
FROM sensor_readings WHERE ts IS NOT NULL GROUP BY device, window_start, window_end
"""

SMOKE_PEAKS_SQL = f"""
WITH r AS (SELECT device, smoke, {_TS} AS t, arrival_time AS batch FROM sensor_readings WHERE ts IS NOT NULL),
b AS (SELECT batch, max(t) AS mx FROM r GROUP BY batch),
w AS (SELECT batch, max(mx) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                    - INTERVAL 2 HOUR AS wm FROM b),
k AS (SELECT *, time_bucket(INTERVAL 1 HOUR, t, TIMESTAMP '1970-01-01') AS ws FROM r JOIN w USING (batch))
SELECT device, ws AS window_start, ws + INTERVAL 1 HOUR AS window_end, max(smoke) AS max_smoke, count(*) AS readings
FROM k WHERE wm IS NULL OR ws + INTERVAL 1 HOUR > wm GROUP BY ALL
HAVING ws + INTERVAL 1 HOUR <= (SELECT max(t) FROM r) - INTERVAL 2 HOUR
"""

SENSOR_WINDOW_AVERAGES_SQL = f"""
SELECT device, time_bucket(INTERVAL 2 HOUR, {_TS}, TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL 2 HOUR, {_TS}, TIMESTAMP '1970-01-01') + INTERVAL 2 HOUR AS window_end,
       avg(humidity) AS humidity_avg, avg(lpg) AS lpg_avg
FROM sensor_readings WHERE ts IS NOT NULL GROUP BY ALL
"""
