"""Exact batch replay of micro-batch watermark rules.

A stream with a watermark drops a row when its event time (or its
window's end) is at or behind the watermark of the micro-batch the row
arrives in, and that watermark is the greatest event time seen in *earlier*
batches minus the allowed delay. With two inputs the smaller of their
watermarks wins, and an input that has not produced data yet holds the
watermark back entirely.

Rebuilding months of history by running thousands of tiny micro-batches
one after the other would take hours. These helpers give the same answer
as one distributed batch job: the rows are tagged with the batch they
arrived in, each batch's watermark is a prefix maximum over the per-batch
maxima, and the late rows are filtered with an ordinary join.

The prefix maximum never sorts the whole history in one task: batches are
grouped into day blocks; a block-level running maximum covers all earlier
days (one row per day) and a window partitioned by day covers the batches
earlier in the same day.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtables.functions.time import floor_time
from streamtables.operators.joins import small_enough
from streamtables.session import run_folder

BLOCK_SECONDS = 86_400


@dataclass(frozen=True)
class TimedInput:
    """One input of a replay: rows tagged with ``batch``, an event-time column and its delay."""

    rows: DataFrame
    event_col: str
    delay_seconds: float
    batch_col: str = "batch"


def batch_by_arrival(col: str, every_seconds: float | None) -> Column:
    """The micro-batch a row arrives in: its arrival time floored to the trigger
    interval, or the arrival time itself when every file is its own batch."""
    return F.col(col) if every_seconds is None else floor_time(col, every_seconds)


def batch_maxima(inputs: Sequence[TimedInput]) -> DataFrame:
    """``(batch, m0, m1, ...)``: each input's greatest event time per batch.

    The result has one row per batch, so its size is bounded by the length
    of the history over the batch interval, not by the number of rows. It
    is checkpointed (written to the session's checkpoint folder), so the
    inputs are scanned and decoded once for it, however often it is used.
    """
    names = [f"m{i}" for i in range(len(inputs))]
    batches = None
    for name, inp in zip(names, inputs):
        # One row per batch, even when all its event times are null.
        per = (inp.rows.groupBy(F.col(inp.batch_col).alias("batch"))
               .agg(F.max(inp.event_col).alias(name)))
        batches = per if batches is None else batches.unionByName(per, allowMissingColumns=True)
    if len(inputs) > 1:
        batches = batches.groupBy("batch").agg(*[F.max(n).alias(n) for n in names])
    return materialize(batches)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of an intermediate result: checkpoint it, or, where
    the session names no checkpoint folder, write it as a table in the
    shared folder the session does name and read it back."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    path = run_folder(spark, "materialized")
    df.write.parquet(path)
    return spark.read.parquet(path)


def batch_watermarks(inputs: Sequence[TimedInput], maxima: DataFrame | None = None) -> DataFrame:
    """``(batch, watermark)`` for every batch in which any input has rows.

    ``watermark`` is null while some input has not yet produced an event
    time in an earlier batch (no row is late then).
    """
    names = [f"m{i}" for i in range(len(inputs))]
    batches = maxima if maxima is not None else batch_maxima(inputs)
    batches = batches.withColumn("block", floor_time("batch", BLOCK_SECONDS))
    earlier_blocks = (batches.groupBy("block").agg(*[F.max(n).alias(n) for n in names]))
    over_blocks = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier_blocks = earlier_blocks.select(
        "block", *[F.max(n).over(over_blocks).alias(f"{n}_blocks") for n in names])
    in_block = Window.partitionBy("block").orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    prior = batches.select(
        "batch", "block", *[F.max(n).over(in_block).alias(f"{n}_here") for n in names])
    prior = prior.join(earlier_blocks, "block", "left")

    marks = []
    for n, inp in zip(names, inputs):
        seen = F.greatest(F.col(f"{n}_blocks"), F.col(f"{n}_here"))
        marks.append(F.timestamp_micros(
            F.unix_micros(seen) - F.lit(int(round(inp.delay_seconds * 1_000_000)))))
    # Any input without earlier data makes the whole expression null.
    watermark = marks[0]
    for m in marks[1:]:
        watermark = F.when(watermark.isNull() | m.isNull(), F.lit(None)).otherwise(F.least(watermark, m))
    return prior.select("batch", watermark.cast("timestamp").alias("watermark"))


def previous_batch_watermarks(marks: DataFrame) -> DataFrame:
    """``(batch, watermark)`` with each batch given its predecessor's watermark.

    Spark 4 drops late rows with the watermark of the batch before (and
    evicts state with the current one). The predecessor is found within
    day blocks; the first batch of a block takes the last watermark of the
    previous block, from a table with one row per block.
    """
    blocked = marks.withColumn("block", floor_time("batch", BLOCK_SECONDS))
    in_block = Window.partitionBy("block").orderBy("batch")
    lagged = blocked.select("batch", "block", F.lag("watermark").over(in_block).alias("__prev"),
                            (F.row_number().over(in_block) == 1).alias("__first"))
    last = blocked.groupBy("block").agg(F.max_by("watermark", "batch").alias("__last"))
    over_blocks = Window.orderBy("block")
    last = last.select("block", F.lag("__last").over(over_blocks).alias("__before"))
    out = lagged.join(last, "block", "left")
    return out.select("batch", F.when(F.col("__first"), F.col("__before"))
                      .otherwise(F.col("__prev")).alias("watermark"))


def final_watermark(inputs: Sequence[TimedInput], maxima: DataFrame | None = None) -> Column:
    """The watermark after the last batch, as a literal instant column: the
    smallest of each input's greatest event time minus its delay.

    Computed from the per-batch maxima; only one number per input reaches
    the driver. Null when an input has no event time.
    """
    batches = maxima if maxima is not None else batch_maxima(inputs)
    names = [f"m{i}" for i in range(len(inputs))]
    row = batches.agg(*[F.unix_micros(F.max(n)).alias(n) for n in names]).first()
    values = []
    for n, inp in zip(names, inputs):
        if row is None or row[n] is None:
            return F.lit(None).cast("timestamp")
        values.append(row[n] - int(round(inp.delay_seconds * 1_000_000)))
    return F.timestamp_micros(F.lit(min(values)))


def watermarks(inputs: Sequence[TimedInput], *, late_by: str = "current") -> tuple[DataFrame, Column]:
    """Per-batch watermarks and the final watermark from one pass over the inputs.

    ``late_by="current"`` judges a batch's rows by that batch's watermark
    (the rule of Spark 3); ``"previous"`` by the batch before's, as Spark 4
    filters late rows.
    """
    maxima = batch_maxima(inputs)
    marks = batch_watermarks(inputs, maxima)
    if late_by == "previous":
        marks = previous_batch_watermarks(marks)
    elif late_by != "current":
        raise ValueError(f"unknown late_by {late_by!r}")
    return marks, final_watermark(inputs, maxima)


MARKS_BROADCAST_MAX_ROWS = 2_000_000


def tag_watermark(rows: DataFrame, marks: DataFrame, batch_col: str = "batch") -> DataFrame:
    """Attach each row's batch watermark as column ``watermark``.

    ``marks`` has one small row per batch; it is broadcast after its row
    count is checked (two million batches is about two years of 30-second
    triggers), so the rows are never shuffled by batch and a burst that
    puts many rows in one batch does not load one task. A longer history
    takes the shuffled join.
    """
    marks = marks.withColumnRenamed("batch", batch_col)
    if small_enough(marks, MARKS_BROADCAST_MAX_ROWS):
        marks = F.broadcast(marks)
    return rows.join(marks, batch_col, "left")
