"""Peaks of the shared event log, replayed as a stream.

``event_value_peaks`` is the end-to-end slice of the package: a stored
table is replayed as a file stream, its wall-clock ``ts`` becomes a UTC
instant with a 2-hour watermark, the highest value per event type is kept
over 1-hour windows sliding every 30 minutes, and the finite stream is
drained in append mode (each window written once, when it closes) into a
Parquet table under the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.functions.time import ntz_to_instant
from streamtables.operators.windows import windowed
from streamtables.session import run_folder
from streamtables.sources.tables import stream_table
from streamtables.streaming.sinks import drain, write_stream

PEAK_COLUMNS = ["event_type", "window_start", "window_end", "max_value"]


def value_peaks(events: DataFrame, *, size: str = "1 hour", slide: str = "30 minutes",
                delay: str = "2 hours") -> DataFrame:
    """Highest ``value`` per ``event_type`` and sliding window of ``ts``.

    ``events.ts`` may be a wall-clock ``timestamp_ntz`` (read as UTC) or an
    instant. Works on a stream (watermarked) or a table.
    """
    ts = ntz_to_instant("ts") if dict(events.dtypes)["ts"] == "timestamp_ntz" else F.col("ts")
    timed = events.select(ts.alias("ts"), "event_type", "value").where(F.col("ts").isNotNull())
    if not events.isStreaming:
        delay = None
    out = windowed(timed, "ts", size, ["event_type"], {"max_value": F.max("value")},
                   slide=slide, delay=delay)
    return out.select(*PEAK_COLUMNS)


def event_value_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ``events`` as a stream and drain the closed-window peaks.

    Append mode on a finite stream keeps only windows whose end is at or
    before the last event time minus the 2-hour delay; later windows are
    still open when the input ends.
    """
    work = run_folder(spark, "event_value_peaks")
    stream = stream_table(spark, data_dir, "events")
    query = write_stream(value_peaks(stream), "parquet", mode="append",
                         checkpoint=f"{work}/checkpoint", path=f"{work}/table",
                         trigger="available_now", name=None)
    drain(query)
    return spark.read.parquet(f"{work}/table").select(*PEAK_COLUMNS)


# Reference SQL (DuckDB) over a view named events: windows still open when
# the input ends (end after the last event time minus 2 hours) are left out.
EVENT_VALUE_PEAKS_SQL = """
WITH w AS (
  SELECT event_type, value,
         time_bucket(INTERVAL 30 MINUTE, ts, TIMESTAMP '1970-01-01') - i * INTERVAL 30 MINUTE AS window_start
  FROM events, range(2) r(i) WHERE ts IS NOT NULL)
SELECT event_type, window_start, window_start + INTERVAL 1 HOUR AS window_end, max(value) AS max_value
FROM w
WHERE window_start + INTERVAL 1 HOUR <= (SELECT max(ts) - INTERVAL 2 HOUR FROM events)
GROUP BY ALL
"""
