"""Address hits sent as ``ip,epochSeconds`` lines, counted by arrival window.

The record is the whole ``(ip, timestamp)`` pair: clients retry, so the
same pair often arrives several times in a row, and the job counts those
repeats within 30-second arrival windows sliding every 10 seconds. Time is
the arrival time only; the record's own timestamp is just part of the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.functions.parse import parse_decimal
from streamtables.operators.records import decode_delimited
from streamtables.operators.windows import assign_windows, windowed
from streamtables.session import run_folder
from streamtables.sources.tables import read_table

WINDOW = "30 seconds"
SLIDE = "10 seconds"


def _hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "address_hits")


# The fields of an address line: the ip as sent, the epoch seconds as a number.
FIELDS = [("ip", None), ("timestamp", lambda c: parse_decimal(c, trim=True))]


def decode_addresses(lines: DataFrame, on_error: str = "null") -> DataFrame:
    """``arrival_time, value, ip, timestamp`` per line; ``timestamp`` is null
    when the second field is absent or not a finite number (``on_error`` as
    in ``decode_delimited``)."""
    return decode_delimited(lines, FIELDS, "value", ",", on_error=on_error,
                            keep=["arrival_time", "value"], drop_trailing_empty=False)


def decode_address_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every address line as an ip and a numeric timestamp (null when unreadable)."""
    return decode_addresses(_hits(spark, data_dir)).select("arrival_time", "ip", "timestamp")


def accepted_hits(lines: DataFrame) -> DataFrame:
    return decode_addresses(lines, on_error="drop")


def rejected_hits(lines: DataFrame) -> DataFrame:
    """Lines that cannot be decoded, kept with their arrival time."""
    return decode_addresses(lines).where(F.col("timestamp").isNull()).select("arrival_time", "value")


def repeats(lines: DataFrame) -> DataFrame:
    """Identical ``(ip, timestamp)`` records per sliding arrival window."""
    out = windowed(accepted_hits(lines), "arrival_time", WINDOW, ["ip", "timestamp"],
                   {"count": F.count(F.lit(1))}, slide=SLIDE)
    return out.select("window_start", "window_end", "ip", "timestamp", "count")


def repeated_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeats of each (ip, timestamp) record per 30-second arrival window,
    every 10 seconds, stored beside the quarantine of rejected lines."""
    work = run_folder(spark, "repeated_clicks")
    write_repeats(_hits(spark, data_dir), f"{work}/repeats", f"{work}/quarantine")
    return spark.read.parquet(f"{work}/repeats")


def write_repeats(lines: DataFrame, table: str, quarantine_table: str) -> None:
    """Store the repeat counts and, beside them, the rejected lines."""
    repeats(lines).write.mode("overwrite").parquet(table)
    rejected_hits(lines).write.mode("overwrite").parquet(quarantine_table)


def address_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted record once per sliding arrival window containing it."""
    decoded = accepted_hits(_hits(spark, data_dir)).select("arrival_time", "ip", "timestamp")
    return assign_windows(decoded, "arrival_time", WINDOW, SLIDE)


# Reference SQL (DuckDB) over a view named address_hits.
DECODED_ADDRESSES_SQL = r"""
WITH s AS (
  SELECT arrival_time,
         CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ',+$', '') = '' THEN []
              ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f
  FROM address_hits)
SELECT arrival_time, f[1] AS ip,
       CASE WHEN regexp_full_match(trim(f[2]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN try_cast(trim(f[2]) AS DOUBLE) END AS timestamp
FROM s
"""

DECODE_ADDRESS_LINES_SQL = DECODED_ADDRESSES_SQL

REPEATED_CLICKS_SQL = f"""
WITH a AS (SELECT * FROM ({DECODED_ADDRESSES_SQL}) WHERE timestamp IS NOT NULL),
w AS (SELECT ip, timestamp,
             time_bucket(INTERVAL 10 SECOND, arrival_time, TIMESTAMPTZ '1970-01-01 00:00:00+00') - i * INTERVAL 10 SECOND AS ws
      FROM a, range(3) r(i))
SELECT ws AS window_start, ws + INTERVAL 30 SECOND AS window_end, ip, timestamp, count(*) AS count
FROM w GROUP BY ALL
"""

ADDRESS_WINDOWS_SQL = f"""
WITH a AS (SELECT * FROM ({DECODED_ADDRESSES_SQL}) WHERE timestamp IS NOT NULL),
w AS (SELECT arrival_time, ip, timestamp,
             time_bucket(INTERVAL 10 SECOND, arrival_time, TIMESTAMPTZ '1970-01-01 00:00:00+00') - i * INTERVAL 10 SECOND AS ws
      FROM a, range(3) r(i))
SELECT ws AS window_start, ws + INTERVAL 30 SECOND AS window_end, arrival_time, ip, timestamp FROM w
"""
