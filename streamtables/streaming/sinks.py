"""Starting, draining and delivering streaming queries.

Every sink here is restartable: offsets and state live in the query's
checkpoint folder, and the batch writers key their output by the
micro-batch id, so a batch replayed after a failure overwrites its own
output instead of adding to it.

Output modes and sinks:

* ``append`` rows go to any file format (``write_stream``);
* ``update`` and ``complete`` rows go through ``foreachBatch``:
  ``write_batches`` keeps every batch's rows under its batch id,
  ``latest_rows`` reads the newest row per key back (a merge on read, so
  no batch rewrites the whole table), and ``write_snapshots`` keeps the
  latest complete result as the table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def _trigger(writer, trigger):
    if trigger is None:
        return writer
    if trigger == "available_now":
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    return writer.trigger(processingTime=trigger)


def write_stream(df: DataFrame, fmt: str, *, mode: str = "append", checkpoint: str,
                 path: str | None = None, trigger: str | None = None, name: str | None = None,
                 partition_by: Sequence[str] = (), **options) -> StreamingQuery:
    """Start ``df`` into a sink of format ``fmt`` (``parquet``, ``json``,
    ``console``, ``memory``, ``kafka``...).

    ``trigger`` is an interval such as ``"10 seconds"``, ``"available_now"``
    to drain the backlog and stop, or None to run batches back to back.
    """
    writer = df.writeStream.format(fmt).outputMode(mode).option("checkpointLocation", checkpoint)
    if path is not None:
        writer = writer.option("path", path)
    if name is not None:
        writer = writer.queryName(name)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.options(**options)
    return _trigger(writer, trigger).start()


def write_topic(df: DataFrame, servers: str, topic: str, *, checkpoint: str, mode: str = "update",
                trigger: str | None = None) -> StreamingQuery:
    """Deliver a ``value`` (and optional ``key``) column to a Kafka topic.

    Kafka delivery is at-least-once: a batch replayed after a failure may
    send its records again.
    """
    return write_stream(df, "kafka", mode=mode, checkpoint=checkpoint, trigger=trigger,
                        **{"kafka.bootstrap.servers": servers, "topic": topic})


def batch_writer(path: str, *, fmt: str = "parquet", batch_col: str = "batch_id",
                 extra: Callable[[DataFrame, int], DataFrame] | None = None):
    """A ``foreachBatch`` function that stores each batch under its batch id.

    The batch's folder is replaced as a whole, so a batch that is replayed
    leaves one copy, and none of its old rows if it is empty by now. An empty
    batch still stores its columns, so the table can always be read.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch if extra is None else extra(batch, batch_id)
        out.write.mode("overwrite").format(fmt).save(f"{path}/{batch_col}={batch_id}")
    return write


def write_each_batch(df: DataFrame, write: Callable[[DataFrame, int], None], *, checkpoint: str, mode: str = "update",
                     trigger: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start ``df`` with ``write(rows, batch_id)`` as its sink."""
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    if name is not None:
        writer = writer.queryName(name)
    return _trigger(writer, trigger).start()


def write_batches(df: DataFrame, path: str, *, checkpoint: str, mode: str = "update",
                  trigger: str | None = None, name: str | None = None,
                  extra: Callable[[DataFrame, int], DataFrame] | None = None) -> StreamingQuery:
    """Store each micro-batch's output rows under its batch id."""
    return write_each_batch(df, batch_writer(path, extra=extra), checkpoint=checkpoint, mode=mode, trigger=trigger, name=name)


def latest_rows(spark: SparkSession, path: str, keys: Sequence[str], *,
                batch_col: str = "batch_id", keep_batch: bool = False) -> DataFrame:
    """The newest stored row of every key across all batches (merge on read).

    One aggregate keyed by ``keys``: each task keeps only its newest row per
    key before the shuffle, so a key updated in every batch costs one row
    per task, not one per batch. A long-running job compacts the log by
    writing this result to a new table from time to time.
    """
    stored = spark.read.parquet(path)
    values = [c for c in stored.columns if c not in keys and c != batch_col]
    newest = F.max_by(F.struct(*[F.col(c) for c in values + [batch_col]]), F.col(batch_col))
    out = stored.groupBy(*keys).agg(newest.alias("__row")).select(*keys, "__row.*")
    cols = list(keys) + values + ([batch_col] if keep_batch else [])
    return out.select(*[c for c in stored.columns if c in cols])


def write_snapshots(df: DataFrame, path: str, *, checkpoint: str, trigger: str | None = None,
                    name: str | None = None) -> StreamingQuery:
    """Keep the complete result after each batch as that batch's snapshot.

    Readers take the newest complete snapshot (``current_snapshot``); a
    snapshot becomes visible only when its batch has committed.
    """
    return write_batches(df, path, checkpoint=checkpoint, mode="complete", trigger=trigger, name=name)


def current_snapshot(spark: SparkSession, path: str, *, batch_col: str = "batch_id") -> DataFrame:
    """The newest stored snapshot, without its batch id."""
    stored = spark.read.parquet(path)
    newest = stored.agg(F.max(batch_col)).first()[0]
    return stored.where(F.col(batch_col) == F.lit(newest)).drop(batch_col)


def fan_out(df: DataFrame, sinks: Sequence[dict]) -> list[StreamingQuery]:
    """Start one independent query per sink description.

    Each sink is a dict of :func:`write_stream` arguments and must have its
    own checkpoint. The plan runs once per sink.
    """
    return [write_stream(df, **sink) for sink in sinks]


def drain(queries: Sequence[StreamingQuery] | StreamingQuery, timeout: float | None = None) -> None:
    """Wait for queries started with ``available_now`` to finish, raising their errors."""
    if isinstance(queries, StreamingQuery):
        queries = [queries]
    for q in queries:
        if timeout is None:
            q.awaitTermination()
        else:
            q.awaitTermination(timeout)
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
