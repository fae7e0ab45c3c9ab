"""Stored rows offered as a stream in the order in which they arrived.

A file stream takes files by their modification time. A table's own files
need not be in any order of time, so the rows are first written to files that
each hold one stretch of arrival times, with modification times in the same
order. A batch then takes a set number of files, and arrival times never go
back from one batch to the next.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def land_in_order(rows: DataFrame, folder: str, time_col: str, files: int) -> None:
    """Add ``rows`` to ``folder`` as about ``files`` files in the order of ``time_col``.

    Rows with equal times share a file. What was landed before stays ahead.
    Needs storage that keeps the modification times it is given, as HDFS and
    shared file systems do.
    """
    target = f"{folder}/{time.time_ns()}"
    rows.repartitionByRange(files, time_col).write.parquet(target)
    context = rows.sparkSession.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(target)
    storage = path.getFileSystem(context._jsc.hadoopConfiguration())
    # Spark names files by partition, and partitions are in the order of the column.
    landed = sorted((s.getPath() for s in storage.listStatus(path) if s.getPath().getName().startswith("part-")),
                    key=lambda p: p.getName())
    now = time.time_ns() // 1_000_000
    for place, file in enumerate(landed):
        storage.setTimes(file, now + place, -1)


def replay_files(spark: SparkSession, folder: str, schema, files_per_trigger: int = 1) -> DataFrame:
    """The landed rows as a stream of at most ``files_per_trigger`` files a batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(f"{folder}/*")


def replay_in_order(rows: DataFrame, folder: str, time_col: str, files: int, files_per_trigger: int = 1) -> DataFrame:
    """Land a table's rows in ``folder`` and replay them."""
    land_in_order(rows, folder, time_col, files)
    return replay_files(rows.sparkSession, folder, rows.schema, files_per_trigger)


def replay_with_stop(rows: DataFrame, folder: str, time_col: str, run: Callable[[DataFrame], None]) -> None:
    """Replay about half of a table, stop, and replay the rest.

    ``run`` is called twice with the stream, the second time with further
    files in it, and has to resume from its own checkpoint.
    """
    middle = rows.agg(F.percentile_approx(F.unix_micros(time_col), 0.5)).first()[0] or 0
    early = F.unix_micros(time_col) <= middle
    for part in (early, ~early):
        land_in_order(rows.where(part), folder, time_col, 2)
        run(replay_files(rows.sparkSession, folder, rows.schema))
