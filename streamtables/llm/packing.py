"""Training sequences by power-of-two decomposition.

A document's ids are split into pieces whose lengths are powers of two: as
many of the largest length as fit, then the binary digits of what remains.
Each piece is a sequence of its own, so that no sequence crosses documents
and none needs padding. Sequences of one length form a bucket, from which
batches of equal shape are drawn: no partition holds two lengths, and large
buckets are spread over many partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from streamtables.llm.tokens import binary_slices, encoded_parts, library_memory, read_tokenizer

BYTES_PER_TOKEN = 4  # about, in prose
BYTES_PER_ID = 4
PARTITION_BYTES = 64 << 20
PIECE_COST = 1024  # of handling a piece, in tokens


def piece_lengths(lengths: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and length of each piece, in the order of rows and longest first."""
    powers = longest >> np.arange(longest.bit_length())
    counts = np.concatenate([(lengths // longest)[:, None], (lengths[:, None] & powers[1:]) > 0], axis=1).astype(np.int64)
    return (np.repeat(np.repeat(np.arange(len(lengths)), len(powers)), counts.ravel()),
            np.repeat(np.tile(powers, len(lengths)), counts.ravel()))


def _pieces(tokenizer, end_id: int, longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, ids, lengths in encoded_parts(batches, "text", library_memory(tokenizer.value), end_id):
            rows, sizes = piece_lengths(lengths, longest)
            starts = np.cumsum(sizes) - sizes
            yield pa.RecordBatch.from_pydict({
                "doc_id": part["doc_id"].take(pa.array(rows)),
                "start": pa.array(starts - (np.cumsum(lengths) - lengths)[rows]),
                "length": pa.array(sizes), "doc_tokens": pa.array(lengths[rows]),
                "ids": binary_slices(ids.astype("<u4", copy=False), sizes)})
    return run


def bucket_partitions(docs: DataFrame, text: str, longest: int) -> dict[int, int]:
    """How many partitions each length gets, by the work its pieces make, as estimated from the texts' sizes.

    Every other text counts as having a piece of each length that it could
    have, so that many texts of equal size at most double a partition's work.
    """
    tokens = F.coalesce(F.octet_length(text), F.lit(0)) / BYTES_PER_TOKEN + 1
    powers = [longest >> k for k in range(longest.bit_length())]
    pieces = [F.sum(F.when(2 * tokens >= p, tokens / p if p == longest else 0.5)) for p in powers]
    counts = docs.agg(*[c.alias(str(p)) for p, c in zip(powers, pieces)]).first()
    work = {p: (counts[str(p)] or 0) * (p + PIECE_COST) for p in powers}
    size = sum((counts[str(p)] or 0) * p * BYTES_PER_ID for p in powers)
    total = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), int(size // PARTITION_BYTES))
    return {p: max(1, round(total * w / max(1, sum(work.values())))) for p, w in work.items()}


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, doc_id: str = "doc_id",
                   text: str = "text", longest: int = 4096) -> DataFrame:
    """Encode every whole text and split it into sequences of power-of-two length.

    Returns a row per piece: ``doc_id``, ``start`` (its document's ids before
    it), ``length`` (the bucket), ``doc_tokens``, ``ids`` (little-endian
    unsigned 32-bit integers), ``sequence_id`` and ``offset`` within the
    sequence, here always 0. Each document is followed by ``end_id``; a null
    text counts as empty and yields that id alone. Rows that repeat an id are
    packed each on their own; an empty table gives no pieces. ``longest`` is a
    power of two. All pieces in a partition have the same length.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"not a power of two: {longest}")
    tokenizer = read_tokenizer(docs.sparkSession, tokenizer_file)
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    pieces = (docs.mapInArrow(_pieces(tokenizer, end_id, longest),
                              "doc_id long, start long, length long, doc_tokens long, ids binary")
              .withColumn("offset", F.lit(0).cast("long")))
    parts = bucket_partitions(docs, "text", longest)
    firsts = dict(zip(parts, accumulate(parts.values(), initial=0)))
    of_length = lambda values: F.create_map(*[F.lit(v) for pair in values.items() for v in pair])[F.col("length")]
    # A piece's place depends on the piece alone, so a repeated task deals the same pieces to the same places.
    place = of_length(firsts) + F.pmod(F.xxhash64("doc_id", "start"), of_length(parts))
    return (pieces.repartitionById(sum(parts.values()), place.cast("int"))
            .withColumn("sequence_id", F.monotonically_increasing_id())
            .select("doc_id", "start", "length", "doc_tokens", "ids", "sequence_id", "offset"))
