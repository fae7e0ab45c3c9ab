"""Word counts over lines of free text.

Two tokenizers are in use, and they differ only at the end of a line:
the running word count splits on every single space and keeps every
token, empty ones included (``'a  b '`` gives ``a, '', b, ''``); the
arrival-window counts split the way a JVM line parser does and drop the
empty tokens at the end (``a, '', b``). Tokens are compared exactly, with
case, punctuation and Unicode kept. Word frequencies are heavy-headed;
counts are built-in aggregates, so frequent words are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.functions.time import floor_time
from streamtables.operators.aggregates import count_by
from streamtables.operators.records import tokenize
from streamtables.operators.windows import windowed
from streamtables.session import run_folder
from streamtables.sources.replays import replay_with_stop
from streamtables.sources.tables import read_table, stream_table
from streamtables.streaming.sinks import batch_writer, drain, latest_rows, write_topic

TOKEN_COLUMNS = ["line_id", "pos", "token"]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every space-separated token with its line and 1-based position."""
    return tokenize(_lines(spark, data_dir), "value", " ", keep_trailing_empty=True, pos="pos",
                    keep=["line_id"]).select(*TOKEN_COLUMNS)


def tokenize_lines_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens with the empty ones at the end of each line dropped."""
    return tokenize(_lines(spark, data_dir), "value", " ", keep_trailing_empty=False, pos="pos",
                    keep=["line_id"]).select(*TOKEN_COLUMNS)


def word_counts(lines: DataFrame) -> DataFrame:
    """Running count per word, with ``value``: the row as a JSON record."""
    words = tokenize(lines, "value", " ", keep_trailing_empty=True, token="word")
    counts = count_by(words, ["word"])
    return counts.select("word", "count",
                         F.to_json(F.struct("word", "count")).alias("value"))


def run_word_count(lines: DataFrame, records: str, table: str, checkpoint: str, *,
                   trigger: str | None = "available_now"):
    """Deliver changed counts (update mode) to two sinks from one query.

    Each batch's JSON records go to ``records`` (the outgoing topic: one
    ``value`` per changed word, at-least-once) and the same rows to
    ``table`` (the readable, console-like copy), both under the batch id so
    a replayed batch replaces its own output. One query and one checkpoint
    feed both sinks, so the counts are computed once per batch.
    """
    to_records = batch_writer(records, fmt="json")
    to_table = batch_writer(table)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            to_records(batch.select("value"), batch_id)
            to_table(batch, batch_id)
        finally:
            batch.unpersist()

    writer = (word_counts(lines).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(deliver))
    if trigger == "available_now":
        writer = writer.trigger(availableNow=True)
    elif trigger is not None:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def publish_word_counts(lines: DataFrame, servers: str, topic: str, checkpoint: str, *,
                        trigger: str | None = "2 seconds"):
    """Send changed word counts to a Kafka topic as unkeyed JSON ``value``
    records on every trigger (update mode, at-least-once). Needs the Kafka
    connector on the classpath."""
    return write_topic(word_counts(lines).select("value"), servers, topic, checkpoint=checkpoint,
                       mode="update", trigger=trigger)


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the lines as a stream and read back each word's latest count."""
    work = run_folder(spark, "word_count")
    drain(run_word_count(stream_table(spark, data_dir, "text_lines"), f"{work}/records",
                         f"{work}/table", f"{work}/checkpoint"))
    return latest_rows(spark, f"{work}/table", ["word"]).select("word", "count", "value")


def word_count_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same counts from a job that is stopped after half of the lines and resumed from its checkpoint."""
    work = run_folder(spark, "word_count_restart")
    replay_with_stop(_lines(spark, data_dir), f"{work}/files", "arrival_time", lambda lines: drain(
        run_word_count(lines, f"{work}/records", f"{work}/table", f"{work}/checkpoint")))
    return latest_rows(spark, f"{work}/table", ["word"]).select("word", "count", "value")


def word_counts_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outgoing records of the running word count: one unkeyed JSON
    ``value`` per changed word per batch, with the batch id it was sent in."""
    work = run_folder(spark, "word_counts_to_topic")
    drain(run_word_count(stream_table(spark, data_dir, "text_lines"), f"{work}/records",
                         f"{work}/table", f"{work}/checkpoint"))
    return spark.read.json(f"{work}/records", schema="value string, batch_id long")


def sliding_word_counts(lines: DataFrame, *, size: str = "30 seconds", slide: str = "10 seconds") -> DataFrame:
    """Word counts per sliding window of arrival time."""
    words = tokenize(lines, "value", " ", keep_trailing_empty=False, token="word",
                     keep=["arrival_time"])
    out = windowed(words, "arrival_time", size, ["word"], {"count": F.count(F.lit(1))}, slide=slide)
    return out.select("window_start", "window_end", "word", "count")


def recent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over the last 30 s of arrivals, every 10 s."""
    return sliding_word_counts(_lines(spark, data_dir))


def batch_word_counts(lines: DataFrame, batch_seconds: int = 5) -> DataFrame:
    """Word counts within each tumbling batch interval of arrivals."""
    words = tokenize(lines, "value", " ", keep_trailing_empty=False, token="word",
                     keep=["arrival_time"])
    start = floor_time("arrival_time", batch_seconds)
    out = words.groupBy(start.alias("batch_start"), "word").agg(F.count(F.lit(1)).alias("count"))
    return out.select("batch_start",
                      F.timestamp_micros(F.unix_micros("batch_start") + F.lit(batch_seconds * 1_000_000))
                      .alias("batch_end"), "word", "count")


def words_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts within each 5-second batch of arrivals."""
    return batch_word_counts(_lines(spark, data_dir))


# Reference SQL (DuckDB) over a view named text_lines.
_ALL_TOKENS = "SELECT line_id, arrival_time, unnest(string_split(value, ' ')) AS token, " \
              "generate_subscripts(string_split(value, ' '), 1) AS pos FROM text_lines"
_TRIMMED_TOKENS = """
SELECT line_id, arrival_time, unnest(t) AS token, generate_subscripts(t, 1) AS pos FROM (
  SELECT line_id, arrival_time,
         CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []
              ELSE string_split(rtrim(value, ' '), ' ') END AS t
  FROM text_lines)
"""

TOKENIZE_LINES_SQL = f"SELECT line_id, CAST(pos AS INTEGER) AS pos, token FROM ({_ALL_TOKENS})"
TOKENIZE_LINES_TRIMMED_SQL = f"SELECT line_id, CAST(pos AS INTEGER) AS pos, token FROM ({_TRIMMED_TOKENS})"

WORD_COUNT_SQL = f"""
SELECT token AS word, count(*) AS count, to_json({{'word': token, 'count': count(*)}})::VARCHAR AS value
FROM ({_ALL_TOKENS}) GROUP BY token
"""

WORD_COUNT_RESTART_SQL = WORD_COUNT_SQL

RECENT_WORDS_SQL = f"""
WITH w AS (SELECT token, time_bucket(INTERVAL 10 SECOND, arrival_time, TIMESTAMPTZ '1970-01-01 00:00:00+00')
                         - i * INTERVAL 10 SECOND AS ws
           FROM ({_TRIMMED_TOKENS}), range(3) r(i))
SELECT ws AS window_start, ws + INTERVAL 30 SECOND AS window_end, token AS word, count(*) AS count
FROM w GROUP BY ALL
"""

WORDS_PER_BATCH_SQL = f"""
WITH w AS (SELECT token, time_bucket(INTERVAL 5 SECOND, arrival_time, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS bs
           FROM ({_TRIMMED_TOKENS}))
SELECT bs AS batch_start, bs + INTERVAL 5 SECOND AS batch_end, token AS word, count(*) AS count
FROM w GROUP BY ALL
"""
