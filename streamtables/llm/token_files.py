"""Token ids in compressed binary files, by bit-plane shuffling.

A file's segments hold whole documents. A segment's ids are cut into blocks
of fixed size; a block is transposed into planes, the first of which holds
the lowest byte (or bit) of every id, the next the second-lowest, and so on.
High planes are nearly constant, so each plane is compressed on its own with
zstandard. An index of the planes' sizes lets a reader open a single block.
Segments are rows of Parquet files: Spark commits them whole, also when tasks
are repeated, to any store that it can write.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from streamtables.llm.tokens import binary_slices, encoded_parts, library_memory, read_tokenizer

_SEGMENT = ("part int, start_in_part long, doc_ids binary, doc_lengths binary, doc_nulls binary, "
            "n_ids long, block_ids int, plane_bits int, plane_sizes array<int>, planes binary")

_BLOCK_FILES = 1024


def to_planes(ids: np.ndarray, plane_bits: int) -> list[bytes]:
    """The 32 bit planes or 4 byte planes of some 32-bit ids, lowest first."""
    octets = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if plane_bits == 8:
        return [octets[:, k].tobytes() for k in range(4)]
    bits = np.unpackbits(octets, axis=1, bitorder="little")
    return [p.tobytes() for p in np.packbits(bits.T, axis=1, bitorder="little")]


def from_planes(planes: list[bytes], n: int, plane_bits: int) -> np.ndarray:
    rows = np.stack([np.frombuffer(p, np.uint8) for p in planes])
    if plane_bits == 1:
        rows = np.packbits(np.unpackbits(rows, axis=1, bitorder="little")[:, :n].T, axis=1, bitorder="little").T
    return np.ascontiguousarray(rows.T).view("<u4").ravel()


def _segments(tokenizer, end_id: int, segment_ids: int, block_ids: int,
              plane_bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=1)
        part, start = TaskContext.get().partitionId(), 0

        def segment(docs: list, ids: list, lengths: list) -> pa.RecordBatch:
            all_ids = np.concatenate(ids)
            planes = [compressor.compress(p) for k in range(0, len(all_ids), block_ids)
                      for p in to_planes(all_ids[k: k + block_ids], plane_bits)]
            doc_ids = pa.concat_arrays(docs)
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "start_in_part": pa.array([start], pa.int64()),
                "doc_ids": pa.array([np.asarray(doc_ids.fill_null(0)).tobytes()], pa.binary()),
                "doc_lengths": pa.array([np.concatenate(lengths).tobytes()], pa.binary()),
                "doc_nulls": pa.array([np.asarray(doc_ids.is_null()).tobytes()], pa.binary()),
                "n_ids": pa.array([len(all_ids)], pa.int64()), "block_ids": pa.array([block_ids], pa.int32()),
                "plane_bits": pa.array([plane_bits], pa.int32()),
                "plane_sizes": pa.array([[len(p) for p in planes]], pa.list_(pa.int32())),
                "planes": pa.array([b"".join(planes)], pa.binary())})

        docs, ids, lengths, held = [], [], [], 0
        for rows, new, sizes in encoded_parts(batches, "text", library_memory(tokenizer.value), end_id):
            docs, ids, lengths, held = [*docs, rows["doc_id"]], [*ids, new], [*lengths, sizes], held + len(new)
            if held >= segment_ids:
                yield segment(docs, ids, lengths)
                start += held
                docs, ids, lengths, held = [], [], [], 0
        if docs:
            yield segment(docs, ids, lengths)
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, doc_id: str = "doc_id",
                      text: str = "text", segment_ids: int = 1 << 20, block_ids: int = 1 << 16,
                      plane_bits: int = 8) -> None:
    """Encode every whole text and write the ids to the new folder ``path``, in ascending order of id.

    Each document is followed by ``end_id``. A null text counts as empty, so
    that only ``end_id`` is written; null ids come first; rows that repeat an
    id are all kept, side by side or in neighbouring files. Files are cut by
    ranges of the id, then of the text's hash, so no file outgrows the others.
    """
    tokenizer = read_tokenizer(docs.sparkSession, tokenizer_file)
    order = ["doc_id", F.xxhash64("text")]
    (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(_segments(tokenizer, end_id, segment_ids, block_ids, plane_bits), _SEGMENT)
     .write.option("compression", "none").parquet(path))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor()
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1).to_pylist()[0]
            ends = np.cumsum(row["plane_sizes"])
            n_planes, ids = 32 // row["plane_bits"], []
            for block, first in enumerate(range(0, row["n_ids"], row["block_ids"])):
                own = range(block * n_planes, (block + 1) * n_planes)
                planes = [decompressor.decompress(row["planes"][ends[p] - row["plane_sizes"][p]: ends[p]]) for p in own]
                ids.append(from_planes(planes, min(row["block_ids"], row["n_ids"] - first), row["plane_bits"]))
            lengths = np.frombuffer(row["doc_lengths"], np.int64)
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(np.frombuffer(row["doc_ids"], np.int64), mask=np.frombuffer(row["doc_nulls"], bool)),
                "start": pa.array(row["start"] + np.cumsum(lengths) - lengths),
                "n_tokens": pa.array(lengths), "ids": binary_slices(np.concatenate(ids), lengths)})


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of :func:`write_token_files`.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` (little-endian unsigned 32-bit integers).
    """
    segments = spark.read.schema(_SEGMENT).parquet(path)
    parts = (segments.groupBy("part").agg(F.max(F.col("start_in_part") + F.col("n_ids")).alias("n"))
             .withColumn("block", F.floor(F.col("part") / _BLOCK_FILES)))
    # Sums over the files of a block, and over the blocks: one short row for each thousand files.
    blocks = parts.groupBy("block").agg(F.sum("n").alias("n"))
    blocks = blocks.select("block", (F.sum("n").over(Window.orderBy("block")) - F.col("n")).alias("before_block"))
    in_block = F.sum("n").over(Window.partitionBy("block").orderBy("part")) - F.col("n")
    before = (parts.withColumn("before", in_block).join(F.broadcast(blocks), "block")
              .select("part", (F.col("before") + F.col("before_block")).alias("before")))
    return (segments.join(F.broadcast(before), "part")
            .withColumn("start", F.col("before") + F.col("start_in_part"))
            .select("start", "doc_ids", "doc_lengths", "doc_nulls", "n_ids", "block_ids", "plane_bits", "plane_sizes", "planes")
            .mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids binary"))
