"""Nearest neighbours by a block matrix join.

Vectors are packed into blocks, each vector also as 8-bit codes with a scale.
Every block of queries meets every block of candidates in a tile, whose
products of codes give all inner products at once, with a bound on the error
that rounding to codes makes. Only pairs that may still reach a query's best
``k`` are computed again from the original components.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from streamtables.llm.common import checkpointed
from streamtables.llm.embedding_dedup import usable

_BLOCK = "block long, size int, ids binary, vectors binary, codes binary, scales binary, rests binary"


def _packed(block_rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Blocks of up to ``block_rows`` vectors of one length: components, codes, scales and the codes' errors."""
    def block(size: int, ids: np.ndarray, x: np.ndarray) -> pa.RecordBatch:
        scales = np.abs(x).max(axis=1) / 127
        scales[scales == 0] = np.finfo(float).tiny
        codes = np.rint(x / scales[:, None]).astype(np.int8)
        rests = np.sqrt(((x - codes * scales[:, None]) ** 2).sum(axis=1))
        return pa.RecordBatch.from_pydict({
            "size": pa.array([size], pa.int32()),
            **{name: pa.array([v.tobytes()], pa.binary()) for name, v in
               (("ids", ids), ("vectors", x), ("codes", codes), ("scales", scales), ("rests", rests))}})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}
        for batch in batches:
            sizes = np.asarray(batch["size"])
            values = batch["embedding"].flatten().to_numpy(zero_copy_only=False)
            starts, ids = np.cumsum(sizes) - sizes, np.asarray(batch["id"])
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                old_ids, old = waiting.pop(size, (ids[:0], np.empty((0, size))))
                all_ids = np.concatenate([old_ids, ids[rows]])
                x = np.concatenate([old, values[starts[rows][:, None] + np.arange(size)]])
                while len(x) >= block_rows:
                    yield block(size, all_ids[:block_rows], x[:block_rows])
                    all_ids, x = all_ids[block_rows:], x[block_rows:]
                waiting[size] = [all_ids, x]
        for size, (ids, x) in waiting.items():
            if len(x):
                yield block(size, ids, x)
    return run


def _read(row: dict, prefix: str) -> tuple[np.ndarray, ...]:
    size = row["size"]
    get = lambda name, kind=float: np.frombuffer(row[prefix + name], kind)
    return (get("ids", np.int64), get("vectors").reshape(-1, size),
            get("codes", np.int8).reshape(-1, size).astype(np.float32), get("scales"), get("rests"))


def _tile_best(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The best ``k`` candidates of each query within each tile."""
    def best(row: dict) -> pa.RecordBatch:
        q_ids, q, q_codes, q_scales, q_rests = _read(row, "q_")
        c_ids, c, c_codes, c_scales, c_rests = _read(row, "")
        q_norms = np.sqrt((q * q).sum(axis=1))
        c_norms = np.sqrt((c * c).sum(axis=1))
        out = []
        for first in range(0, len(q), 256):
            at = slice(first, first + 256)
            # Products of codes are whole numbers; in slices of 1,024 axes 32-bit floats hold them exactly.
            close = sum((q_codes[at, d: d + 1024] @ c_codes[:, d: d + 1024].T).astype(float)
                        for d in range(0, q.shape[1], 1024)) * q_scales[at, None] * c_scales
            # q.c - q'.c' = q'.(c - c') + (q - q').c, with q' and c' the decoded vectors.
            error = ((q_norms[at] + q_rests[at])[:, None] * c_rests + q_rests[at, None] * c_norms) * (1 + 1e-9) + 1e-12 * q_norms[at, None] * c_norms
            close[q_ids[at, None] == c_ids] = -np.inf
            sure = close - error
            floor = np.partition(sure, -k, axis=1)[:, -k] if len(c) > k else np.full(len(close), -np.inf)
            for i, query in enumerate(q_ids[at]):
                some = np.flatnonzero((close[i] + error[i] >= floor[i]) & (close[i] > -np.inf))
                scores = (c[some] * q[first + i]).sum(axis=1)
                top = heapq.nsmallest(k, zip((-scores).tolist(), c_ids[some].tolist()))
                out += [(int(query), v, -s) for s, v in top]
        queries, ids, scores = zip(*out) if out else ((), (), ())
        return pa.RecordBatch.from_pydict({"query_id": pa.array(queries, pa.int64()),
                                           "vec_id": pa.array(ids, pa.int64()), "score": pa.array(scores, pa.float64())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                yield best(batch.slice(k, 1).to_pylist()[0])
    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, vec_id: str = "vec_id",
                    embedding: str = "embedding", query_rows: int = 1024, candidate_rows: int = 8192) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, found exactly.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal
    scores rank by smaller id. A query's own id is no candidate. Null, zero
    and non-finite vectors and null ids take no part; vectors of different
    length never meet; with fewer than ``k`` candidates all are returned. Rows
    that repeat an id are candidates of their own, and queries that repeat one
    are one query.

    Each candidate is sent once for each block of queries and each query once
    for each block of candidates; a tile holds one block of both, and returns
    at most ``k`` rows a query.
    """
    def clean(df: DataFrame) -> DataFrame:
        return (df.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).cast("array<double>").alias("embedding"))
                .where(usable(F.col("embedding")) & F.col("id").isNotNull())
                .withColumn("size", F.size("embedding")))

    def packed(df: DataFrame, rows: int) -> DataFrame:
        schema = _BLOCK.replace("block long, ", "")
        return checkpointed(df.mapInArrow(_packed(rows), schema).select(F.monotonically_increasing_id().alias("block"), "*"))

    asked = clean(queries).dropDuplicates(["id"])
    q = packed(asked.repartition(-(-max(1, asked.count()) // query_rows)), query_rows)
    c = packed(clean(vectors), candidate_rows)
    # One number for each block, so a few for every million vectors.
    numbers = lambda blocks: F.array(*[F.lit(r[0]) for r in blocks.select("block").collect()]).cast("array<long>")
    tiles = (c.withColumn("q_block", F.explode(numbers(q)))
             .join(q.select(F.col("block").alias("q_block"), "size", *[F.col(n).alias(f"q_{n}") for n in ("ids", "vectors", "codes", "scales", "rests")],
                            F.explode(numbers(c)).alias("block")), ["q_block", "block", "size"]))
    best = tiles.mapInArrow(_tile_best(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
