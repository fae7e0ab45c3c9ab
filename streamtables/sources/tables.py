"""Stored Parquet tables, read as batches or replayed as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Replay a stored table as a stream.

    A file stream needs a directory, so the folder holding the table is
    watched with a glob filter that keeps only this table's file(s); the
    schema is taken from the stored table. ``files_per_trigger`` caps how
    many files one micro-batch takes.
    """
    path = table_path(data_dir, name)
    stored = spark.read.parquet(path)
    reader = spark.readStream.schema(stored.schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    files = stored.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return (reader.option("pathGlobFilter", f"{name}.parquet")
                .parquet(data_dir))
    return reader.parquet(path)
