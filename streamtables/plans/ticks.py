"""Stock ticks: sliding price peaks with a watermark, late-tick audit, hourly stats.

Ticks arrive as multi-line JSON files, one file a minute; a micro-batch is
one file (one ``arrival_time``). The peak job keeps the highest price per
stock over 1-hour windows sliding every 30 minutes with a 2-hour watermark
and emits each window once it closes. ``peaks_with_audit`` runs it over the
stored history and lists what it throws away as too late;
``peaks_replay`` works out the same peaks in one batch job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtables.functions.time import flatten_window
from streamtables.operators.windows import windowed
from streamtables.session import run_folder
from streamtables.sources.files import read_files
from streamtables.sources.replays import land_in_order, replay_files
from streamtables.sources.tables import read_table, stream_table
from streamtables.streaming import replay
from streamtables.streaming.sinks import drain, latest_rows, write_batches, write_stream

# The declared schema of one tick in the landed JSON files.
FILE_SCHEMA = T.StructType([
    T.StructField("stock", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("price", T.DoubleType()),
])
PEAK_COLUMNS = ["stock", "window_start", "window_end", "max_price"]
SIZE_SECONDS = 3600
SLIDE_SECONDS = 1800
DELAY_SECONDS = 7200


def _ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stock_ticks")


def peaks_stream(ticks: DataFrame, *, delay: str = "2 hours", lost: Column | None = None) -> DataFrame:
    """Streaming form: highest price per stock and sliding hour, watermarked.

    ``lost`` is 1 for ticks that no longer count for the earlier of their two windows.
    """
    timed = ticks.where(F.col("tick_time").isNotNull())
    price = F.col("price")
    if lost is None:
        out = windowed(timed, "tick_time", "1 hour", ["stock"], {"max_price": F.max(price)}, slide="30 minutes", delay=delay)
        return out.select(*PEAK_COLUMNS)
    window = F.window("tick_time", f"{SIZE_SECONDS} seconds", f"{SLIDE_SECONDS} seconds")
    placed = timed.withWatermark("tick_time", delay).withColumn("window", window)
    in_later = F.unix_micros("tick_time") - F.unix_micros("window.start") < SLIDE_SECONDS * 1_000_000
    out = placed.where((lost == 0) | in_later).groupBy("window", "stock").agg(F.max(price).alias("max_price"))
    return flatten_window(out).select(*PEAK_COLUMNS)


def _tagged(ticks: DataFrame, late_by: str = "current") -> tuple[DataFrame, Column]:
    """Ticks with a time, each tagged with its file's batch watermark."""
    timed = (ticks.where(F.col("tick_time").isNotNull())
             .withColumn("batch", replay.batch_by_arrival("arrival_time", None)))
    marks, closed_by = replay.watermarks([replay.TimedInput(timed, "tick_time", DELAY_SECONDS)],
                                         late_by=late_by)
    return replay.tag_watermark(timed, marks), closed_by


def peaks_replay(ticks: DataFrame, *, late_by: str = "current") -> DataFrame:
    """Append-mode peaks when every file is a micro-batch, as one batch job
    (``late_by`` as in ``replay.watermarks``)."""
    tagged, closed_by = _tagged(ticks, late_by)
    windows = tagged.withColumn("window", F.window("tick_time", f"{SIZE_SECONDS} seconds",
                                                   f"{SLIDE_SECONDS} seconds"))
    kept = windows.where(F.col("watermark").isNull() | (F.col("window.end") > F.col("watermark")))
    out = (kept.groupBy("window", "stock")
           .agg(F.max("price").alias("max_price"))
           .where(F.col("window.end") <= closed_by))
    return out.select("stock", F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "max_price")


def late_windows(ticks: DataFrame) -> DataFrame:
    """Ticks with a time, each with its batch's ``watermark`` and ``lost_windows``, how many of its two
    windows had closed by then.

    A tick at time t lies in the windows ending at ``floor(t, 30 min) + 30
    min`` and ``+ 60 min``; each is lost when its end is at or before the
    watermark. Counting both ends per row needs no expansion and no shuffle
    beyond the watermark lookup, and repeated rows stay separate.
    """
    tagged, _ = _tagged(ticks)
    micros = F.unix_micros("tick_time")
    slide = SLIDE_SECONDS * 1_000_000
    first_end = micros - F.pmod(micros, F.lit(slide)) + F.lit(slide)
    wm = F.unix_micros("watermark")
    lost = ((first_end <= wm).cast("int") + ((first_end + F.lit(slide)) <= wm).cast("int"))
    return tagged.drop("batch").withColumn("lost_windows", F.coalesce(lost, F.lit(0)))


AUDIT_COLUMNS = ["stock", "tick_time", "price", "arrival_time", "watermark", "lost_windows"]


def late_tick_audit(ticks: DataFrame) -> DataFrame:
    """The ticks that lose at least one window."""
    return late_windows(ticks).where(F.col("lost_windows") > 0).select(*AUDIT_COLUMNS)


def peaks_with_audit(ticks: DataFrame, work: str, *, files: int = 3) -> tuple[DataFrame, DataFrame]:
    """Run the live peak job over stored ticks; returns its peaks and the ticks it lost as too late.

    Live, every file of a minute is a batch. Each tick is judged once by those
    batches. Those that lose a window go to the audit table ``late`` in
    ``work``; the ticks go on to the job in ``files`` stretches of arrival
    time, a few large batches instead of thousands. A tick that lost only the
    earlier of its windows still counts for the later one.
    """
    spark = ticks.sparkSession
    judged = replay.materialize(late_windows(ticks).select(*AUDIT_COLUMNS))
    judged.where(F.col("lost_windows") > 0).write.parquet(f"{work}/late")
    land_in_order(judged.where(F.col("lost_windows") < 2), f"{work}/files", "arrival_time", files)
    stream = replay_files(spark, f"{work}/files", judged.schema)
    drain(write_stream(peaks_stream(stream, lost=F.col("lost_windows")), "parquet", checkpoint=f"{work}/checkpoint",
                       path=f"{work}/peaks", trigger="available_now"))
    return spark.read.parquet(f"{work}/peaks"), spark.read.parquet(f"{work}/late")


def price_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest price per stock over sliding hours, each window emitted once it closes."""
    return peaks_with_audit(_ticks(spark, data_dir), run_folder(spark, "price_peaks"))[0]


def late_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks whose window contributions the peak job drops as late, with the watermark and windows lost."""
    return peaks_with_audit(_ticks(spark, data_dir), run_folder(spark, "late_ticks"))[1]


def hourly_stats(ticks: DataFrame) -> DataFrame:
    """Ticks and lowest, highest and mean price per stock and hour."""
    out = windowed(ticks.where(F.col("tick_time").isNotNull()), "tick_time", "1 hour", ["stock"], {
        "ticks": F.count(F.lit(1)), "min_price": F.min("price"), "max_price": F.max("price"),
        "avg_price": F.avg("price")})
    return out.select("stock", "window_start", "window_end", "ticks", "min_price", "max_price",
                      "avg_price")


def tick_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the ticks as a stream without a watermark, update mode; the
    table holds the latest update per (stock, hour)."""
    work = run_folder(spark, "tick_hourly_stats")
    drain(write_batches(hourly_stats(stream_table(spark, data_dir, "stock_ticks")), f"{work}/table",
                        checkpoint=f"{work}/checkpoint", mode="update", trigger="available_now"))
    return latest_rows(spark, f"{work}/table", ["stock", "window_start"]).select(
        "stock", "window_start", "window_end", "ticks", "min_price", "max_price", "avg_price")


def read_tick_files(spark: SparkSession, path: str, *, streaming: bool = False,
                    files_per_trigger: int | None = None) -> DataFrame:
    """Multi-line JSON tick files (each one document: an array of ticks) with
    the declared schema; ``arrival_time`` comes from the ``arrival_time=...``
    folder of each file."""
    schema = T.StructType(FILE_SCHEMA.fields + [T.StructField("arrival_time", T.TimestampType())])
    raw = read_files(spark, path, "json", schema, streaming=streaming, multi_line=True,
                     files_per_trigger=files_per_trigger)
    return raw.select("stock", F.col("timestamp").alias("tick_time"), "price", "arrival_time")


def land_tick_files(spark: SparkSession, source: str, table: str, checkpoint: str, *,
                    files_per_trigger: int = 1) -> None:
    """Append every tick of a watched JSON directory to a Parquet table;
    rerunning with the same checkpoint takes only new files."""
    stream = read_tick_files(spark, source, streaming=True, files_per_trigger=files_per_trigger)
    drain(write_stream(stream, "parquet", mode="append", checkpoint=checkpoint, path=table,
                       trigger="available_now"))


def run_price_peaks(spark: SparkSession, source: str, table: str, checkpoint: str, *,
                    files_per_trigger: int = 1, trigger: str | None = "available_now") -> None:
    """The live peak job: watch a JSON tick directory, watermark ticks by
    2 hours, and append each closed (stock, window) peak once to a Parquet
    table; a rerun with the same checkpoint resumes offsets and state."""
    stream = read_tick_files(spark, source, streaming=True, files_per_trigger=files_per_trigger)
    query = write_stream(peaks_stream(stream), "parquet", mode="append", checkpoint=checkpoint,
                         path=table, trigger=trigger)
    if trigger == "available_now":
        drain(query)


# Reference SQL (DuckDB) over a view named stock_ticks.
_REPLAY = """
WITH t AS (SELECT *, arrival_time AS batch, row_number() OVER () AS rid FROM stock_ticks WHERE tick_time IS NOT NULL),
b AS (SELECT batch, max(tick_time) AS mx FROM t GROUP BY batch),
w AS (SELECT batch, max(mx) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                    - INTERVAL 2 HOUR AS wm FROM b),
x AS (SELECT t.*, wm, time_bucket(INTERVAL 30 MINUTE, tick_time, TIMESTAMPTZ '1970-01-01 00:00:00+00') - i * INTERVAL 30 MINUTE AS ws
      FROM t JOIN w USING (batch), range(2) r(i)),
y AS (SELECT *, wm IS NOT NULL AND ws + INTERVAL 1 HOUR <= wm AS late FROM x)
"""

PRICE_PEAKS_SQL = _REPLAY + """
SELECT stock, ws AS window_start, ws + INTERVAL 1 HOUR AS window_end, max(price) AS max_price
FROM y WHERE NOT late GROUP BY ALL
HAVING ws + INTERVAL 1 HOUR <= (SELECT max(tick_time) FROM t) - INTERVAL 2 HOUR
"""

LATE_TICKS_SQL = _REPLAY + """
SELECT stock, tick_time, price, arrival_time, wm AS watermark,
       CAST(count(*) FILTER (WHERE late) AS INTEGER) AS lost_windows
FROM y GROUP BY rid, stock, tick_time, price, arrival_time, wm HAVING count(*) FILTER (WHERE late) > 0
"""

TICK_HOURLY_STATS_SQL = """
SELECT stock, time_bucket(INTERVAL 1 HOUR, tick_time, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       time_bucket(INTERVAL 1 HOUR, tick_time, TIMESTAMPTZ '1970-01-01 00:00:00+00') + INTERVAL 1 HOUR AS window_end,
       count(*) AS ticks, min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price
FROM stock_ticks WHERE tick_time IS NOT NULL GROUP BY ALL
"""
