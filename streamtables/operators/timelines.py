"""Rows in the time order of their key: sessions, and the latest earlier row.

Both need each row's neighbours in time. A window over a whole key would put
a hot key's rows in one task, so keys are cut into blocks of time: windows
run within a key's block, and a small second step, with a few rows for each
key and block, carries over from earlier blocks what later ones need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtables.functions.time import floor_time
from streamtables.streaming.replay import materialize

BLOCK_SECONDS = 3600


def _opened(time: str, previous: Column, gap_seconds: int) -> Column:
    """The row's time where more than the gap has passed since ``previous``, else null."""
    passed = F.unix_micros(F.col(time)) - F.unix_micros(previous)
    return F.when(passed.isNull() | (passed > gap_seconds * 1_000_000), F.col(time))


def with_sessions(df: DataFrame, key: str, time: str, gap_seconds: int, *, out: str = "session_start",
                  block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Add to each row the start of its key's session.

    A session ends when more than ``gap_seconds`` pass without a row; exactly
    that long continues it. Rows without key or time are left out.

    Sessions are first found within each block of time; the pieces, at most
    one for every gap in a block, are then joined across blocks.
    """
    in_block = Window.partitionBy(key, "__block").orderBy(time)
    rows = (df.where(F.col(key).isNotNull() & F.col(time).isNotNull())
            .withColumn("__block", floor_time(time, block_seconds))
            .withColumn("__opened", _opened(time, F.lag(time).over(in_block), gap_seconds))
            .withColumn("__piece", F.max("__opened").over(in_block)))
    rows = materialize(rows.drop("__block", "__opened"))
    of_key = Window.partitionBy(key).orderBy("__piece")
    pieces = (rows.groupBy(key, "__piece").agg(F.max(time).alias("__end"))
              .withColumn("__opened", _opened("__piece", F.lag("__end").over(of_key), gap_seconds))
              .select(key, "__piece", F.max("__opened").over(of_key).alias(out)))
    return rows.join(pieces, [key, "__piece"]).drop("__piece")


def latest_before(events: DataFrame, history: DataFrame, key: str, event_time: str, history_time: str,
                  values: Sequence[str], *, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Join each event to the latest row of ``history`` with its key, at or before its time, however old.

    Adds ``history_time`` and ``values``, null where there is no such row. Of
    rows with the same time the one with the smallest values counts. Every
    event stays, also without key or time, and repeated events each stay.
    """
    block = lambda time: floor_time(time, block_seconds).alias("block")
    known = materialize(
        history.where(F.col(key).isNotNull() & F.col(history_time).isNotNull())
        .groupBy(F.col(key).alias("key"), F.col(history_time).alias("time")).agg(F.min(F.struct(*values)).alias("values"))
        .select("key", block("time"), F.struct("time", "values").alias("found")))
    events = materialize(events)
    placed = events.select(F.col(key).alias("key"), block(event_time), F.col(event_time).alias("at"), F.struct("*").alias("event"))

    # What every block with events takes over from the key's earlier blocks.
    ends = known.groupBy("key", "block").agg(F.max("found").alias("last"), F.lit(False).alias("asked"))
    asked = placed.where("key is not null and at is not null").groupBy("key", "block").agg(F.lit(True).alias("asked"))
    earlier = Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (ends.unionByName(asked, allowMissingColumns=True)
               .groupBy("key", "block").agg(F.max("last").alias("last"), F.max("asked").alias("asked"))
               .select("key", "block", "asked", F.last("last", ignorenulls=True).over(earlier).alias("found"))
               .where("asked and found is not null").drop("asked"))

    rows = (placed.unionByName(known.withColumn("at", F.col("found.time")), allowMissingColumns=True)
            .unionByName(carried, allowMissingColumns=True))  # no time, so first in its block
    in_order = (Window.partitionBy("key", "block").orderBy(F.asc_nulls_first("at"), F.col("event").isNotNull())
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = rows.withColumn("found", F.when(F.col("key").isNotNull() & (F.col("event").isNull() | F.col("at").isNotNull()),
                                            F.last("found", ignorenulls=True).over(in_order)))
    return found.where("event is not null").select(
        "event.*", F.col("found.time").alias(history_time), *[F.col(f"found.values.{v}").alias(v) for v in values])
