"""Near-duplicate embeddings by a subspace pigeonhole join.

Unit vectors with cosine of at least ``c`` lie within squared distance
``2 - 2c``. A rotation spreads that distance evenly over the axes, which are
cut into blocks. If every block of two vectors differed by more than its
share of the budget, the whole would exceed it; so each close pair is close
in at least one block.

Vectors are laid out by slabs of the rotated axes and packed into chunks that
know their range on every axis. A range join pairs the chunks that come near
enough, without a shuffle: tasks read the stored chunks. Pairs of vectors that
are close in any block are verified with the full vectors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from streamtables.llm.common import checkpointed
from streamtables.llm.components import Groups, connected_components

_SLACK = 1e-5  # over the error of rotated coordinates, held as 32-bit floats


def usable(embedding: Column) -> Column:
    """True for vectors without null, NaN or infinite components that are not all zero."""
    x = embedding.cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(x, lambda v: v != 0), F.lit(False))


@lru_cache
def _rotation(dims: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(dims).standard_normal((dims, dims)))[0]


def _blocks(dims: int, block_dims: int) -> list[tuple[int, int, float]]:
    """First and last axis of each block, and its share of the whole squared distance."""
    n = max(1, dims // block_dims)
    edges = [dims * k // n for k in range(n + 1)]
    return [(a, b, (b - a) / dims) for a, b in zip(edges[:-1], edges[1:])]


def _unit(flat: np.ndarray) -> np.ndarray:
    scaled = flat / np.abs(flat).max(axis=1, keepdims=True)  # no overflow in the squares
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _turned(flat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors in their unit form and in their rotated form."""
    unit = _unit(flat.astype(float))
    return unit, (unit @ _rotation(flat.shape[1])).astype(np.float32)


def _slabs(budget: float, block_dims: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each vector with its slab on the first axis of each block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dims, rows, flat in _by_length(batch):
                turned = _turned(flat)[1]
                slabs = np.stack([np.floor(turned[:, a] / np.sqrt(budget * share + _SLACK))
                                  for a, _, share in _blocks(dims, block_dims)], axis=1)
                yield pa.RecordBatch.from_pydict({
                    **{name: batch[name].take(pa.array(rows)) for name in ("id", "copies", "size", "embedding")},
                    "slabs": pa.array(slabs.astype(np.int32).tolist(), pa.list_(pa.int32()))})
    return run


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The vectors of each length: that length, their rows, and their components."""
    sizes = np.asarray(batch["size"])
    values = batch["embedding"].flatten().to_numpy(zero_copy_only=False)
    starts = np.cumsum(sizes) - sizes
    for dims in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == dims)
        yield dims, rows, values[starts[rows][:, None] + np.arange(dims)]


_CHUNK = "size int, ids binary, copies binary, vectors binary, low array<float>, high array<float>"


def _chunks(chunk_rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sorted vectors packed into chunks of one length, each with its range on every rotated axis."""
    def packed(dims: int, parts: list) -> pa.RecordBatch:
        ids, copies, flat = (np.concatenate(x) for x in zip(*parts))
        turned = _turned(flat)[1]
        return pa.RecordBatch.from_pydict({
            "size": pa.array([dims], pa.int32()), "ids": [ids.tobytes()], "copies": [copies.tobytes()], "vectors": [flat.tobytes()],
            "low": pa.array([turned.min(axis=0)], pa.list_(pa.float32())), "high": pa.array([turned.max(axis=0)], pa.list_(pa.float32()))})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting, length = [], 0, None
        for batch in batches:
            ids, copies = np.asarray(batch["id"]), np.asarray(batch["copies"])
            for dims, rows, flat in _by_length(batch):
                if held and dims != length:
                    yield packed(length, held)
                    held, waiting = [], 0
                length, first = dims, 0
                while first < len(rows):
                    some = slice(first, first + chunk_rows - waiting)
                    held.append((ids[rows[some]], copies[rows[some]], flat[some]))
                    waiting, first = waiting + len(rows[some]), some.stop
                    if waiting == chunk_rows:
                        yield packed(length, held)
                        held, waiting = [], 0
        if held:
            yield packed(length, held)
    return run


def _near(a: np.ndarray, b: np.ndarray, limits: list[tuple[int, int, float]]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` within the squared distance of at least one block."""
    near = np.zeros((len(a), len(b)), bool)
    for first, last, limit in limits:
        x, y = a[:, first:last], b[:, first:last]
        gap = np.maximum(0, np.maximum(x.min(axis=0) - y.max(axis=0), y.min(axis=0) - x.max(axis=0)))
        if (gap * gap).sum() > limit:
            continue
        # One product gives x.y - (x.x + y.y) / 2, which is half the squared distance below zero.
        one = lambda v: np.ones((len(v), 1), np.float32)
        half = lambda v: (v * v).sum(axis=1, keepdims=True) / -2
        near |= np.hstack([x, half(x), one(x)]) @ np.hstack([y, one(y), half(y)]).T >= limit / -2
    return np.divmod(np.flatnonzero(near), len(b))


def _chunk_links(cosine: float, block_dims: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links between the vectors of two chunks: their number by vector, and enough of them to join its components."""
    def links(pair: dict) -> pa.RecordBatch:
        dims, itself = pair["size"], pair["chunk"] == pair["other"]
        sides = ("",) if itself else ("", "other_")
        read = lambda name, kind: np.concatenate([np.frombuffer(pair[side + name], kind) for side in sides])
        ids, copies = read("ids", np.int64), read("copies", np.int64)
        unit, turned = _turned(read("vectors", np.float32 if pair["single"] else np.float64).reshape(-1, dims))
        limits = [(a, b, (2 - 2 * cosine) * share + 2 * _SLACK) for a, b, share in _blocks(dims, block_dims)]
        split = len(pair["ids"]) // 8
        start = 0 if itself else split
        groups, found = Groups(len(ids)), np.zeros(len(ids), np.int64)
        for i in range(0, split, 256):
            for j in range(i if itself else start, len(ids), 1024):
                x, y = _near(turned[i: min(i + 256, split)], turned[j: j + 1024], limits)
                x, y = x + i, y + j
                if itself:
                    x, y = x[x < y], y[x < y]
                for k in range(0, len(x), 1 << 16):
                    p, q = x[k: k + (1 << 16)], y[k: k + (1 << 16)]
                    linked = (unit[p] * unit[q]).sum(axis=1) >= cosine
                    p, q = p[linked], q[linked]
                    np.add.at(found, p, copies[q])
                    np.add.at(found, q, copies[p])
                    groups.join(p, q)
        some = np.flatnonzero(found)
        return pa.RecordBatch.from_pydict({"id": ids[some], "found": found[some], "joined": ids[groups.first[some]]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                yield links(batch.slice(k, 1).to_pylist()[0])
    return run


def _range_gap(a: str, b: str) -> Column:
    """The least squared distance between vectors of two chunks, by their ranges on the rotated axes."""
    below = lambda x, y: F.zip_with(f"{x}.low", f"{y}.high", lambda low, high: low.cast("double") - high)
    gaps = F.zip_with(below(a, b), below(b, a), lambda x, y: F.greatest(x, y, F.lit(0.0)))
    return F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap)


def near_duplicate_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding",
                           cosine: float = 0.9, block_dims: int = 16, tile_rows: int = 4096) -> DataFrame:
    """Links between all vectors whose cosine is at least ``cosine``, summed up by vector.

    Returns for each row ``vec_id``, ``n_links`` (other rows linked to it),
    ``component_id`` (the smallest id reachable by links) and ``kept`` (it is
    that id). Null, zero and non-finite vectors and those of another length
    link with nothing; repeated rows count as rows of their own; an empty
    table gives an empty result.

    Equal vectors are compared once. The others are stored once, in chunks of
    ``tile_rows``; each task reads some of them and compares those whose ranges
    come near enough, and returns a row for each linked vector of two chunks,
    never the pairs. So data stored and shuffled grow with the vectors, work
    with the pairs of chunks that are near each other.
    """
    single = vectors.schema[embedding].dataType == T.ArrayType(T.FloatType(), vectors.schema[embedding].dataType.containsNull)
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).cast(f"array<{'float' if single else 'double'}>").alias("embedding"))
    values = F.col("embedding").cast("array<double>")
    keys = [F.xxhash64(values).alias("k1"), F.xxhash64(F.lit(1), values).alias("k2")]
    rows = rows.select("vec_id", "embedding", usable(F.col("embedding")).alias("ok"), *keys)
    classes = (rows.where("ok and vec_id is not null").groupBy("k1", "k2")
               .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
               .withColumn("size", F.size("embedding")))
    placed = classes.select("id", "copies", "size", "embedding").mapInArrow(
        _slabs(2 - 2 * cosine, block_dims),
        f"id long, copies long, size int, embedding array<{'float' if single else 'double'}>, slabs array<int>")
    # Every two partitions meet in a task of their own, so their number grows with the root of the chunks.
    partitions = math.ceil(2 * math.sqrt(max(1, vectors.count()) / tile_rows))
    order = ["size", "slabs", "id"]
    chunks = checkpointed(placed.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
                          .mapInArrow(_chunks(tile_rows), _CHUNK)
                          .select(F.monotonically_increasing_id().alias("chunk"), F.lit(single).alias("single"), "*"))
    near = (F.col("a.size") == F.col("b.size")) & (F.col("a.chunk") <= F.col("b.chunk")) & (
        _range_gap("a", "b") <= 2 - 2 * cosine + _SLACK)
    pairs = (chunks.alias("a").join(chunks.alias("b").hint("shuffle_replicate_nl"), near)
             .select("a.size", "a.single", "a.chunk", F.col("b.chunk").alias("other"), "a.ids", "a.copies", "a.vectors",
                     *[F.col(f"b.{name}").alias(f"other_{name}") for name in ("ids", "copies", "vectors")]))
    found = checkpointed(pairs.mapInArrow(_chunk_links(cosine, block_dims), "id long, found long, joined long"))
    links = found.groupBy("id").agg(F.sum("found").alias("found"))
    components = connected_components(found, "id", "joined")
    joined = (classes.select("k1", "k2", "id", "copies")
              .join(links, "id", "left")
              .join(components.withColumnRenamed("node", "id"), "id", "left")
              .withColumn("ok", F.lit(True)))
    return (rows.drop("embedding").join(joined, ["k1", "k2", "ok"], "left")
            .select("vec_id",
                    F.coalesce(F.col("copies") - 1 + F.coalesce("found", F.lit(0)), F.lit(0)).alias("n_links"),
                    F.coalesce("component", "id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
