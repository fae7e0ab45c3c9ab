"""Line streams, and the options with which topics are read and written; no broker is needed."""

from unittest.mock import MagicMock

from pyspark.sql import functions as F

from streamtables.sources.files import read_lines, read_topic
from streamtables.streaming.sinks import drain, write_stream, write_topic
from tests.streams import new_dir, write_text_files


def test_line_stream_reads_every_line(spark):
    folder = new_dir()
    write_text_files(f"{folder}/in", {"a.txt": "one two\n\n  three\n", "b.txt": "one two\nlast"})
    lines = read_lines(spark, f"{folder}/in", files_per_trigger=1)
    assert lines.isStreaming and lines.columns == ["value", "arrival_time"]
    drain(write_stream(lines, "parquet", path=f"{folder}/out", checkpoint=f"{folder}/cp", trigger="available_now"))
    stored = spark.read.parquet(f"{folder}/out")
    assert sorted(r.value for r in stored.collect()) == ["", "  three", "last", "one two", "one two"]
    assert stored.where("arrival_time is null").count() == 0
    assert stored.select("arrival_time").distinct().count() == 2  # a time for each batch


def test_topic_source_options(spark):
    session = MagicMock()
    source = session.readStream.format.return_value
    source.options.return_value.load.return_value = spark.range(1).select(
        F.lit(b"k").alias("key"), F.lit(b"v").alias("value"), F.lit("clicks").alias("topic"), F.lit(3).alias("partition"),
        F.lit(7).alias("offset"), F.lit("2024-03-04").cast("timestamp").alias("timestamp"), F.lit(0).alias("timestampType"))
    rows = read_topic(session, "host:9092", "clicks", starting_offsets="earliest", maxOffsetsPerTrigger="500")
    session.readStream.format.assert_called_once_with("kafka")
    source.options.assert_called_once_with(**{
        "kafka.bootstrap.servers": "host:9092", "subscribe": "clicks", "startingOffsets": "earliest",
        "failOnDataLoss": "true", "maxOffsetsPerTrigger": "500"})
    assert rows.columns == ["topic", "partition_id", "record_offset", "record_time", "record_key", "value"]
    assert rows.select("topic", "partition_id", "record_offset").first() == ("clicks", 3, 7)


def test_topic_sink_options():
    rows = MagicMock()
    writer = rows.writeStream
    for step in ("format", "outputMode", "option", "options", "trigger"):
        getattr(writer, step).return_value = writer
    write_topic(rows, "host:9092", "totals", checkpoint="shared/totals", trigger="10 seconds")
    writer.format.assert_called_once_with("kafka")
    writer.outputMode.assert_called_once_with("update")
    writer.option.assert_called_once_with("checkpointLocation", "shared/totals")
    writer.options.assert_called_once_with(**{"kafka.bootstrap.servers": "host:9092", "topic": "totals"})
    writer.trigger.assert_called_once_with(processingTime="10 seconds")
    writer.start.assert_called_once_with()
