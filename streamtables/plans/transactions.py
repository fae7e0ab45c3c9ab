"""Card transactions delivered as JSON messages, and raw topic landing.

A transaction's time is the broker's record time, not a field of the
message. Undecodable messages and redeliveries still count as records.
User ``u100`` and store 1 are typically hot; the windowed counts and the
cube are built-in aggregates, combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtables.functions.time import utc_date
from streamtables.operators.records import decode_json
from streamtables.operators.windows import windowed, window_of
from streamtables.session import run_folder
from streamtables.sources.files import read_topic
from streamtables.sources.tables import read_table, stream_table
from streamtables.streaming.sinks import drain, latest_rows, write_batches, write_stream

TOPIC = "transactions"
TRANSACTION_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("card_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("purchase_id", T.LongType()),
    T.StructField("store_id", T.LongType()),
])
DECODED_COLUMNS = ["partition_id", "record_offset", "transaction_id", "card_id", "user_id",
                   "purchase_id", "store_id", "event_timestamp"]


def decode_transaction_records(records: DataFrame) -> DataFrame:
    """Typed transaction fields with the broker time as ``event_timestamp``."""
    txn = records.where(F.col("topic") == TOPIC)
    out = decode_json(txn, TRANSACTION_SCHEMA, keep=["partition_id", "record_offset", "record_time"])
    return out.withColumnRenamed("record_time", "event_timestamp").select(*DECODED_COLUMNS)


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_records")


def decode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction message decoded, with the broker time as its timestamp."""
    return decode_transaction_records(_records(spark, data_dir))


CUBE_COLUMNS = ["grouping_id", "window_start", "window_end", "user_id", "count"]


def window_user_cube(transactions: DataFrame, size: str = "5 minutes") -> DataFrame:
    """Counts per (window, user), per window, per user and overall, in one
    aggregate; ``grouping_id`` tells a subtotal from a real null user.

    No watermark: the per-user and grand-total levels span all time and
    never close, so the stream runs in update mode.
    """
    cubed = (transactions.where(F.col("event_timestamp").isNotNull())
             .cube(window_of("event_timestamp", size).alias("window"), F.col("user_id"))
             .agg(F.count(F.lit(1)).alias("count"), F.grouping_id().alias("grouping_id")))
    return cubed.select(F.col("grouping_id").cast("long").alias("grouping_id"),
                        F.col("window.start").alias("window_start"),
                        F.col("window.end").alias("window_end"), "user_id", "count")


def transaction_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic as a stream, keep the window-by-user cube in update
    mode, and read back the latest update of every group."""
    work = run_folder(spark, "transaction_cube")
    stream = decode_transaction_records(stream_table(spark, data_dir, "topic_records"))
    drain(write_batches(window_user_cube(stream), f"{work}/table", checkpoint=f"{work}/checkpoint",
                        mode="update", trigger="available_now"))
    return latest_rows(spark, f"{work}/table", ["grouping_id", "window_start", "user_id"]).select(
        *CUBE_COLUMNS)


def store_windows(transactions: DataFrame, size: str = "5 minutes") -> DataFrame:
    """Records and distinct transaction ids per store and window."""
    out = windowed(transactions.where(F.col("event_timestamp").isNotNull()), "event_timestamp", size,
                   ["store_id"], {"records": F.count(F.lit(1)),
                                  "transactions": F.count_distinct("transaction_id")})
    return out.select("window_start", "window_end", "store_id", "records", "transactions")


def store_transaction_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and distinct transactions per store and 5-minute window of broker time."""
    return store_windows(decode_transaction_records(_records(spark, data_dir)))


# ---------------------------------------------------------------- each transaction once

UNIQUE_COLUMNS = ["transaction_id", "card_id", "user_id", "purchase_id", "store_id", "event_timestamp"]
_ORDER = ["event_timestamp", "partition_id", "record_offset"]


def first_records(transactions: DataFrame, *also: str) -> DataFrame:
    """The first record of every transaction: the earliest, then that of the lowest partition and offset.

    Records without a ``transaction_id`` are left out; values that differ in
    later deliveries don't count. Works on tables and, in update mode, on
    streams; ``also`` carries further columns of the first record along.
    """
    record = F.struct(*_ORDER, *[c for c in UNIQUE_COLUMNS[1:] if c not in _ORDER], *also)
    return (transactions.where(F.col("transaction_id").isNotNull())
            .groupBy("transaction_id").agg(F.min(record).alias("__first"))
            .select("transaction_id", "__first.*"))


def run_unique_transactions(transactions: DataFrame, table: str, quarantine: str, checkpoint: str, *,
                            trigger: str | None = "available_now"):
    """Write each transaction to ``table`` once, however often and in whatever batch it is delivered again.

    The state keeps every transaction's first record, stamped with the time of
    the batch that brought it. Only transactions whose first record came with
    the present batch are written, so a redelivery writes nothing. Should a
    slow partition bring a record that is even earlier, it is written too and
    ``latest_rows`` prefers it. Batches are stored under their id: one that is
    replayed after a failure replaces its own rows. Records without a
    transaction id go to ``quarantine``, each once. Returns both queries.
    """
    first = first_records(transactions.withColumn("__batch", F.current_timestamp()), "__batch")
    new = first.where(F.col("__batch") == F.current_timestamp()).select(*UNIQUE_COLUMNS)
    unnamed = transactions.where(F.col("transaction_id").isNull())
    return [write_batches(new, table, checkpoint=f"{checkpoint}/transactions", mode="update", trigger=trigger),
            write_stream(unnamed, "parquet", checkpoint=f"{checkpoint}/quarantine", path=quarantine, trigger=trigger)]


def unique_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A table with each transaction once, kept from the stream of deliveries."""
    work = run_folder(spark, "unique_transactions")
    stream = decode_transaction_records(stream_table(spark, data_dir, "topic_records"))
    drain(run_unique_transactions(stream, f"{work}/table", f"{work}/quarantine", f"{work}/checkpoint"))
    return latest_rows(spark, f"{work}/table", ["transaction_id"]).select(*UNIQUE_COLUMNS)


LANDING_COLUMNS = ["topic", "partition_id", "record_offset", "record_time", "record_key", "value",
                   "record_date"]


def land_topics(records: DataFrame, table: str, checkpoint: str, *, trigger: str = "available_now"):
    """Copy raw records, undecoded, to Parquet files split by topic and UTC day.

    The file sink commits each batch once in its log, so a restart from the
    checkpoint neither loses nor repeats records.
    """
    out = records.withColumn("record_date", utc_date("record_time"))
    return write_stream(out, "parquet", mode="append", checkpoint=checkpoint, path=table,
                        trigger=trigger, partition_by=["topic", "record_date"])


def land_broker_topics(spark: SparkSession, servers: str, topics: str, table: str, checkpoint: str, *,
                       trigger: str = "available_now"):
    """Land topics straight from the broker: every partition from its
    earliest offset, and the query fails if offsets were lost (for example
    expired before they were read) rather than skipping them silently."""
    records = read_topic(spark, servers, topics, starting_offsets="earliest", fail_on_data_loss=True)
    return land_topics(records, table, checkpoint, trigger=trigger)


def topic_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the stored broker content from its earliest record."""
    work = run_folder(spark, "topic_landing")
    drain(land_topics(stream_table(spark, data_dir, "topic_records"), f"{work}/table",
                      f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/table").select(*LANDING_COLUMNS)


# Reference SQL (DuckDB) over a view named topic_records.
DECODED_TRANSACTIONS_SQL = """
WITH src AS (SELECT partition_id, record_offset, record_time, decode(value) AS txt
             FROM topic_records WHERE topic = 'transactions'),
j AS (SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN CAST(txt AS JSON) END AS doc FROM src)
SELECT partition_id, record_offset,
       CASE WHEN json_type(doc, '$.transaction_id') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(doc, '$.transaction_id') AS BIGINT) END AS transaction_id,
       CASE WHEN json_type(doc, '$.card_id') = 'VARCHAR' THEN json_extract_string(doc, '$.card_id') END AS card_id,
       CASE WHEN json_type(doc, '$.user_id') = 'VARCHAR' THEN json_extract_string(doc, '$.user_id') END AS user_id,
       CASE WHEN json_type(doc, '$.purchase_id') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(doc, '$.purchase_id') AS BIGINT) END AS purchase_id,
       CASE WHEN json_type(doc, '$.store_id') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(doc, '$.store_id') AS BIGINT) END AS store_id,
       record_time AS event_timestamp
FROM j
"""

DECODE_TRANSACTIONS_SQL = DECODED_TRANSACTIONS_SQL

TRANSACTION_CUBE_SQL = """
WITH t AS (SELECT user_id, time_bucket(INTERVAL 5 MINUTE, event_timestamp, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS ws
           FROM (""" + DECODED_TRANSACTIONS_SQL + """) WHERE event_timestamp IS NOT NULL)
SELECT CAST(grouping(ws, user_id) AS BIGINT) AS grouping_id, ws AS window_start,
       ws + INTERVAL 5 MINUTE AS window_end, user_id, count(*) AS count
FROM t GROUP BY CUBE (ws, user_id)
"""

STORE_TRANSACTION_WINDOWS_SQL = """
WITH t AS (SELECT store_id, transaction_id,
                  time_bucket(INTERVAL 5 MINUTE, event_timestamp, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS ws
           FROM (""" + DECODED_TRANSACTIONS_SQL + """))
SELECT ws AS window_start, ws + INTERVAL 5 MINUTE AS window_end, store_id, count(*) AS records,
       count(DISTINCT transaction_id) AS transactions
FROM t GROUP BY ALL
"""

UNIQUE_TRANSACTIONS_SQL = """
SELECT transaction_id, card_id, user_id, purchase_id, store_id, event_timestamp
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY event_timestamp, partition_id, record_offset) AS place
      FROM (""" + DECODED_TRANSACTIONS_SQL + """) WHERE transaction_id IS NOT NULL)
WHERE place = 1
"""

TOPIC_LANDING_SQL = """
SELECT topic, partition_id, record_offset, record_time, record_key, value,
       CAST(timezone('UTC', record_time) AS DATE) AS record_date
FROM topic_records
"""
