"""Helpers that script small streams: one file per micro-batch, in order."""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq


def new_dir(prefix: str = "stream-") -> str:
    return tempfile.mkdtemp(prefix=prefix, dir="/tmp")


def write_batch_files(folder: str, batches: list[pa.Table], start: int = 0) -> None:
    """One Parquet file per batch, with increasing modification times so a
    file stream takes them in order."""
    os.makedirs(folder, exist_ok=True)
    base = time.time() - 10_000
    for i, table in enumerate(batches, start=start):
        path = os.path.join(folder, f"batch-{i:05d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (base + i, base + i))


def write_text_files(folder: str, files: dict[str, str], start: int = 0) -> None:
    """Text files (relative path -> content) with increasing modification times."""
    base = time.time() - 10_000
    for i, (rel, content) in enumerate(files.items(), start=start):
        path = os.path.join(folder, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(content)
        os.utime(path, (base + i, base + i))
