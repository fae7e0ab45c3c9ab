"""File directories and topics, read as batches or as streams.

Formats are never guessed: CSV readers get a declared schema or read every
column as text, and JSON readers say whether a file is one multi-line
document, because the wrong choice loses rows without an error (a header
line read as data, or a JSON-lines file read as one document).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_files(spark: SparkSession, path: str, fmt: str, schema: StructType | str | None = None,
               *, streaming: bool = False, header: bool = False, multi_line: bool = False,
               files_per_trigger: int | None = None, **options) -> DataFrame:
    """Read a directory of ``csv``, ``json``, ``text`` or ``parquet`` files.

    ``schema`` is positional for headerless CSV. With ``header=True`` and no
    schema, CSV columns are named by the header and all read as strings.
    ``multi_line=True`` reads each JSON file as one document (an object or
    an array of objects). ``files_per_trigger`` throttles a stream.
    """
    reader = spark.readStream if streaming else spark.read
    if schema is not None:
        reader = reader.schema(schema)
    opts = dict(options)
    if fmt == "csv":
        opts.setdefault("header", str(header).lower())
        opts.setdefault("inferSchema", "false")
        opts.setdefault("mode", "PERMISSIVE")
    if fmt == "json":
        opts.setdefault("multiLine", str(multi_line).lower())
    if streaming and files_per_trigger:
        opts["maxFilesPerTrigger"] = str(files_per_trigger)
    return reader.format(fmt).options(**opts).load(path)


def read_lines(spark: SparkSession, path: str, *, streaming: bool = True,
               files_per_trigger: int | None = None) -> DataFrame:
    """Text lines of a directory as ``(value, arrival_time)``.

    ``arrival_time`` is stamped when the line is read, as a socket receiver
    would; jobs that need repeatable results read stored lines that already
    carry their ``arrival_time``.
    """
    reader = spark.readStream if streaming else spark.read
    if streaming and files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.text(path).withColumn("arrival_time", F.current_timestamp())


def read_topic(spark: SparkSession, servers: str, topic: str, *,
               starting_offsets: str = "latest", fail_on_data_loss: bool = True,
               streaming: bool = True, **options) -> DataFrame:
    """Records of a Kafka topic.

    Columns follow the broker record, renamed to this package's envelope:
    ``topic, partition_id, record_offset, record_time, record_key, value``.
    Starts at the latest offset unless told ``earliest``; with
    ``fail_on_data_loss`` the query stops when offsets were lost.
    Needs the Kafka connector on the classpath.
    """
    reader = spark.readStream if streaming else spark.read
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    opts.update(options)
    raw = reader.format("kafka").options(**opts).load()
    return topic_envelope(raw)


def topic_envelope(raw: DataFrame) -> DataFrame:
    """Kafka source columns renamed to the stored-record layout."""
    return raw.select(
        F.col("topic"),
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("record_time"),
        F.col("key").alias("record_key"),
        F.col("value"),
    )
