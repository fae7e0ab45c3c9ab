"""User clicks sent as ``userId#time#url`` lines.

Lines are split on ``#`` the way a JVM line parser splits them: empty
fields at the end of the line do not count, so ``u1#t#`` has two fields.
The time must read exactly ``yyyy-MM-ddTHH:mm:ssZ`` (UTC). Decoding keeps
every line and marks what is unreadable; the click jobs count only lines
with a user, a time and a non-empty url, and the quarantine job sets the
others aside with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.functions.parse import UTC_SECONDS_PATTERN, parse_utc_seconds
from streamtables.functions.time import utc_date
from streamtables.operators.records import field, split_fields
from streamtables.operators.windows import windowed
from streamtables.session import run_folder
from streamtables.sources.files import read_files
from streamtables.sources.tables import read_table, stream_table
from streamtables.streaming.merges import current_rows, merge_stream
from streamtables.streaming.sinks import current_snapshot, drain, write_snapshots, write_stream

ACTIVITY_COLUMNS = ["window_start", "window_end", "userId", "clickCount"]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "click_lines")


def decode_clicks(lines: DataFrame) -> DataFrame:
    """``arrival_time, userId, click_time, url, valid`` for every line."""
    parts = split_fields("value", "#")
    raw = lines.select("arrival_time", "value", parts.alias("__f"))
    return raw.select(
        "arrival_time",
        field(F.col("__f"), 0).alias("userId"),
        parse_utc_seconds(field(F.col("__f"), 1)).alias("click_time"),
        field(F.col("__f"), 2).alias("url"),
        F.size("__f").alias("__n"),
        "value",
    ).withColumn("valid", F.col("userId").isNotNull() & F.col("click_time").isNotNull()
                 & F.col("url").isNotNull())


def decode_click_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click line as typed columns, with a validity flag."""
    return decode_clicks(_lines(spark, data_dir)).select(
        "arrival_time", "userId", "click_time", "url", "valid")


def quarantine(lines: DataFrame) -> DataFrame:
    """Lines that cannot be decoded, with ``too_few_fields`` or ``bad_time``."""
    decoded = decode_clicks(lines)
    reason = (F.when(F.col("__n") < 3, F.lit("too_few_fields"))
              .when(F.col("click_time").isNull(), F.lit("bad_time")))
    return (decoded.select("arrival_time", "value", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def click_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click lines that cannot be decoded, with the reason."""
    return quarantine(_lines(spark, data_dir))


def accepted_clicks(lines: DataFrame) -> DataFrame:
    """Decoded clicks that the click jobs count: all fields and a non-empty url."""
    return decode_clicks(lines).where(F.col("valid") & (F.col("url") != ""))


def activity(lines: DataFrame, *, size: str = "10 minutes", slide: str = "5 minutes") -> DataFrame:
    """Clicks per user and sliding window of click time (no watermark)."""
    out = windowed(accepted_clicks(lines), "click_time", size, ["userId"],
                   {"clickCount": F.count(F.lit(1))}, slide=slide)
    return out.select(*ACTIVITY_COLUMNS)


def busiest_first(rows: DataFrame) -> DataFrame:
    """Windows in time order, the busiest users first within a window."""
    return rows.orderBy(F.col("window_start").asc(), F.col("clickCount").desc())


def run_activity_snapshots(stream: DataFrame, table: str, checkpoint: str, *, sort: bool = True):
    """Complete mode: after every batch the whole (sorted) result is stored as
    that batch's snapshot."""
    result = activity(stream)
    if sort:
        result = busiest_first(result)
    drain(write_snapshots(result, table, checkpoint=checkpoint, trigger="available_now"))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the click lines as a stream in complete mode and return the
    final snapshot, busiest first within each window."""
    work = run_folder(spark, "user_activity")
    run_activity_snapshots(stream_table(spark, data_dir, "click_lines"), f"{work}/table",
                           f"{work}/checkpoint")
    return busiest_first(current_snapshot(spark, f"{work}/table").select(*ACTIVITY_COLUMNS))


def user_activity_snapshot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table that always holds the latest complete click snapshot."""
    work = run_folder(spark, "user_activity_snapshot_table")
    run_activity_snapshots(stream_table(spark, data_dir, "click_lines"), f"{work}/table",
                           f"{work}/checkpoint", sort=False)
    return current_snapshot(spark, f"{work}/table").select(*ACTIVITY_COLUMNS)


def land_click_files(spark: SparkSession, source: str, table: str, checkpoint: str, *,
                     files_per_trigger: int | None = None) -> None:
    """Append every line of a watched directory of text files to a Parquet table, undecoded.

    ``file_time`` comes from the files' ``file_time=...`` folders. Repeated
    and empty lines are kept. Rerunning with the same checkpoint takes only
    new files, so each line lands exactly once however often the job stops.
    """
    lines = read_files(spark, source, "text", "value string, file_time timestamp", streaming=True,
                       files_per_trigger=files_per_trigger)
    drain(write_stream(lines.select("file_time", "value"), "parquet", checkpoint=checkpoint, path=table,
                       trigger="available_now"))


def url_windows(lines: DataFrame, size: str = "1 hour") -> DataFrame:
    """Clicks and distinct users per url and tumbling hour of click time."""
    out = windowed(accepted_clicks(lines), "click_time", size, ["url"],
                   {"clicks": F.count(F.lit(1)), "users": F.count_distinct("userId")})
    return out.select("window_start", "window_end", "url", "clicks", "users")


def url_click_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and distinct users per url and hour of click time."""
    return url_windows(_lines(spark, data_dir))


# ---------------------------------------------------------------- active users

SUMMARY_SCHEMA = "day date, users binary"


def daily_users(lines: DataFrame, log_size: int = 14) -> DataFrame:
    """One small sketch of the users per UTC day of click time, on tables and on streams.

    A sketch takes at most about 2 ** ``log_size`` bytes; 14 gives an error of about 1 %.
    """
    user = F.concat(F.lit("="), "userId")  # sketches take no empty text, but an empty id is a user too
    return (accepted_clicks(lines).groupBy(utc_date("click_time").alias("day"))
            .agg(F.hll_sketch_agg(user, F.lit(log_size)).alias("users")))


def run_daily_users(lines: DataFrame, table: str, checkpoint: str, *, trigger: str | None = "available_now"):
    """Keep the table of daily sketches current; late clicks change their own day. Returns the query."""
    return merge_stream(daily_users(lines), table, ["day"], F.year("day") * 100 + F.month("day"), checkpoint=checkpoint, trigger=trigger)


def trailing_weeks(summaries: DataFrame) -> DataFrame:
    """Estimated users per day, and over that day and the six before it, from the daily sketches alone."""
    spread = summaries.select("users", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("after"), F.col("day").alias("own"))
    weeks = (spread.select(F.date_add("own", F.col("after")).alias("day"), "users", (F.col("after") == 0).alias("today"))
             .groupBy("day").agg(F.hll_union_agg("users").alias("week"), F.max(F.when(F.col("today"), F.col("users"))).alias("users")))
    estimate = lambda sketch: F.hll_sketch_estimate(sketch).cast("double")
    return weeks.where("users is not null").select("day", estimate("users").alias("daily"), estimate("week").alias("weekly"))


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per day and trailing week, from a table of daily sketches."""
    work = run_folder(spark, "active_users")
    drain(run_daily_users(stream_table(spark, data_dir, "click_lines"), f"{work}/table", f"{work}/checkpoint"))
    return trailing_weeks(current_rows(spark, f"{work}/table", SUMMARY_SCHEMA))


# Reference SQL (DuckDB) over a view named click_lines. The split drops
# empty fields at the end of the line before counting fields.
DECODED_CLICKS_SQL = f"""
WITH s AS (
  SELECT arrival_time, value,
         CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '#+$', '') = '' THEN []
              ELSE string_split(regexp_replace(value, '#+$', ''), '#') END AS f
  FROM click_lines)
SELECT arrival_time, value, len(f) AS n,
       f[1] AS userId,
       CASE WHEN regexp_full_match(f[2], '{UTC_SECONDS_PATTERN}')
            THEN try_strptime(f[2], '%Y-%m-%dT%H:%M:%SZ') END AS click_time,
       f[3] AS url
FROM s
"""

DECODE_CLICK_LINES_SQL = f"""
SELECT arrival_time, userId, click_time, url,
       userId IS NOT NULL AND click_time IS NOT NULL AND url IS NOT NULL AS valid
FROM ({DECODED_CLICKS_SQL})
"""

CLICK_LINE_QUARANTINE_SQL = f"""
SELECT arrival_time, value, CASE WHEN n < 3 THEN 'too_few_fields' ELSE 'bad_time' END AS reason
FROM ({DECODED_CLICKS_SQL}) WHERE n < 3 OR click_time IS NULL
"""

ACCEPTED_CLICKS_SQL = f"SELECT * FROM ({DECODED_CLICKS_SQL}) WHERE n >= 3 AND click_time IS NOT NULL AND url <> ''"

USER_ACTIVITY_SQL = f"""
WITH a AS ({ACCEPTED_CLICKS_SQL}),
w AS (SELECT userId, time_bucket(INTERVAL 5 MINUTE, click_time, TIMESTAMP '1970-01-01') - i * INTERVAL 5 MINUTE AS ws
      FROM a, range(2) r(i))
SELECT ws AS window_start, ws + INTERVAL 10 MINUTE AS window_end, userId, count(*) AS clickCount
FROM w GROUP BY ALL
"""

USER_ACTIVITY_SNAPSHOT_TABLE_SQL = USER_ACTIVITY_SQL

URL_CLICK_WINDOWS_SQL = f"""
WITH a AS ({ACCEPTED_CLICKS_SQL})
SELECT time_bucket(INTERVAL 1 HOUR, click_time, TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL 1 HOUR, click_time, TIMESTAMP '1970-01-01') + INTERVAL 1 HOUR AS window_end,
       url, count(*) AS clicks, count(DISTINCT userId) AS users
FROM a GROUP BY ALL
"""

# The true numbers; the job's are estimates.
ACTIVE_USERS_SQL = f"""
WITH a AS (SELECT DISTINCT CAST(click_time AS DATE) AS day, userId FROM ({ACCEPTED_CLICKS_SQL}))
SELECT d.day, count(DISTINCT userId) FILTER (WHERE a.day = d.day) AS daily, count(DISTINCT userId) AS weekly
FROM (SELECT DISTINCT day FROM a) d JOIN a ON a.day BETWEEN d.day - 6 AND d.day GROUP BY ALL
"""
