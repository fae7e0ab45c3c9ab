"""Tables kept current: each micro-batch's changed rows replace the stored ones.

A table is cut into parts, by a hash of its key or by a time in it. A batch
writes new versions of the parts it touches, below its own id, and then a
small list that says which version of every part is current. Readers follow
the newest list, so they see a batch's rows all at once or not at all. A
batch that is replayed starts from the list of the batch before it, so it
gives the same table again.

Old versions stay until the table is copied (``current_rows`` to a new
folder), so parts should match what a batch changes: days for windows that
mostly move forward in time, a few hash parts for small tables.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamtables.streaming.sinks import write_each_batch


def hash_part(keys: Sequence[str], parts: int) -> Column:
    """A part number from a hash of the key."""
    return F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")


def day_part(time: str) -> Column:
    """A part for each UTC day of a time."""
    return F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int")


def _stored(spark: SparkSession, path: str, schema, versions: dict[int, int]) -> DataFrame:
    """The stored rows of the given versions of some parts."""
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/rows/{batch}/part={part}" for part, batch in sorted(versions.items())])


def merge_writer(path: str, keys: Sequence[str], part: Column) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that puts a batch's rows in place of those with equal keys.

    A table belongs to one streaming query, whose batch ids follow each
    other. Null keys are equal to each other. Of a batch's rows with equal
    keys one is kept.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, schema = batch.sparkSession, batch.schema
        versions = {}
        if batch_id:
            versions = {r["part"]: r["batch"] for r in spark.read.parquet(f"{path}/versions/batch_id={batch_id - 1}").collect()}
        changes = batch.withColumn("part", F.coalesce(part, F.lit(-1))).persist()
        try:
            touched = [r["part"] for r in changes.select("part").distinct().collect()]
            before = _stored(spark, path, schema, {p: versions[p] for p in touched if p in versions})
            both = changes.withColumn("__new", F.lit(True)).unionByName(
                before.withColumns({"part": F.coalesce(part, F.lit(-1)), "__new": F.lit(False)}))
            values = [c for c in schema.names if c not in keys]
            (both.groupBy("part", *keys).agg(F.max_by(F.struct(*values), "__new").alias("__row"))
             .select("part", *keys, "__row.*").select("part", *schema.names)
             .write.mode("overwrite").partitionBy("part").parquet(f"{path}/rows/{batch_id}"))
        finally:
            changes.unpersist()
        versions |= dict.fromkeys(touched, batch_id)
        (spark.createDataFrame(sorted(versions.items()), "part int, batch long").coalesce(1)
         .write.mode("overwrite").parquet(f"{path}/versions/batch_id={batch_id}"))
    return write


def merge_stream(df: DataFrame, path: str, keys: Sequence[str], part: Column, *, checkpoint: str,
                 trigger: str | None = None) -> StreamingQuery:
    """Keep the table at ``path`` current with a stream in update mode."""
    return write_each_batch(df, merge_writer(path, keys, part), checkpoint=checkpoint, mode="update", trigger=trigger)


def current_rows(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table after its newest complete batch. ``schema`` is that of the stream that keeps it."""
    lists = spark.read.parquet(f"{path}/versions")
    newest = lists.where(F.col("batch_id") == lists.agg(F.max("batch_id")).first()[0])
    return _stored(spark, path, schema, {r["part"]: r["batch"] for r in newest.collect()})
