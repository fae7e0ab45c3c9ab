"""Documents with nearly equal sets of word shingles, by a token-group matrix.

Similar documents are put into groups of bounded size, and for each group the
union of its members' shingles is kept: the rows of a matrix of shingles and
groups. A document can only be similar to a member if the group's union holds
most of the document's own shingles. So documents are compared with unions
first, and only groups that reach the bound are opened.

Which groups to try at all follows from the same bound: the first shingles of
two similar sets, in any fixed order, have a certain number in common. The
order puts shingles that many documents share last. A passage that two
otherwise different documents share is too short to reach the number, so it
does not bring them together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from streamtables.llm.common import checkpointed, take_runs, text_parts
from streamtables.llm.components import Groups, connected_components
from streamtables.llm.shingles import shingle_sets

# Hundredths of a set by which its probes outnumber those that make sure of one in common.
_MARGIN = 3


def _common_shingles(docs: DataFrame, width: int, share: float, window: int = 4_000_000) -> np.ndarray:
    """Shingles that at least about ``share`` of all documents hold, sorted.

    There are at most the mean size of a set over ``share`` of them. Tasks
    count within windows of shingles and report only what is frequent there.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count, n = [], 0, 0

        def report() -> pa.RecordBatch:
            shingles, counts = np.unique(np.concatenate(held), return_counts=True)
            often = counts >= max(2, share * n)
            return pa.RecordBatch.from_pydict({"shingle": pa.array(shingles[often].view(np.int64)), "n": pa.array(counts[often])})

        for part in text_parts(batches, "text"):
            sets = shingle_sets(part["text"].to_pylist(), width)
            held, count, n = [*held, *sets], count + sum(map(len, sets)), n + len(sets)
            if count >= window:
                yield report()
                held, count, n = [], 0, 0
        if held:
            yield report()

    least = max(5, share * docs.count())
    found = docs.select("text").mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return np.sort(found.select("shingle").toPandas()["shingle"].to_numpy(np.int64).view(np.uint64))


def least_shared(n: int) -> int:
    """How many probes two similar sets have in common at least, where the smaller one has ``n`` shingles."""
    return 1 + _MARGIN * n // 100


def probes(shingles: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    """The first shingles of a set, some of which any set with this similarity must hold among its own first.

    Similar sets share ``percent`` hundredths of the larger one. All but
    :func:`least_shared` of these can lie after the probes of the set whose
    probes end first.
    """
    n = len(shingles)
    first = n - -(-percent * n // 100) + least_shared(n) if n else 0
    at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
    often = common[at] == shingles if len(common) else np.zeros(n, bool)
    return np.concatenate([shingles[~often], shingles[often]])[:first]


def _profiles(common, width: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each document: the size and two hashes of its set, and its probes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        odd = np.uint64(0x9E3779B97F4A7C15)
        for part in text_parts(batches, "text"):
            sets = shingle_sets(part["text"].to_pylist(), width)
            own = [probes(s, common.value, percent).view(np.int64) for s in sets]
            yield pa.RecordBatch.from_pydict({
                "doc_id": part["doc_id"], "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "k1": pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                "k2": pa.array(np.array([(s * (s | odd)).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                "probes": pa.array(own, pa.list_(pa.int64()))})
    return run


def _shortened(shingles: np.ndarray) -> bytes:
    """The upper 48 bits of each hash, enough to tell the shingles of two documents apart."""
    return shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def _restored(data: bytes) -> np.ndarray:
    octets = np.zeros((len(data) // 6, 8), np.uint8)
    octets[:, 2:] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return octets.view("<u8").ravel()


def _sets(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches, "text"):
            sets = shingle_sets(part["text"].to_pylist(), width)
            yield pa.RecordBatch.from_pydict({"id": part["id"], "places": part["places"],
                                              "shingles": pa.array([_shortened(s) for s in sets], pa.binary())})
    return run


def _open_groups(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Enough links to join the similar documents among a group's members and some others asked about."""
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("asks")  # members first
        asked = [_restored(s) for s in rows["shingles"].to_pylist()]
        ids = np.asarray(rows["id"])
        own = asked[: len(ids) - int(np.asarray(rows["asks"]).sum())]
        groups = Groups(len(ids))
        if own:
            sizes = np.array([len(s) for s in own])
            flat, holders = np.concatenate(own), np.repeat(np.arange(len(own)), sizes)
            order = np.argsort(flat, kind="stable")
            holders = holders[order]
            union, firsts, counts = np.unique(flat[order], return_index=True, return_counts=True)
            for k, shingles in enumerate(asked):
                at = np.minimum(np.searchsorted(union, shingles), len(union) - 1)
                at = at[union[at] == shingles]
                if 100 * len(at) < percent * len(shingles):
                    continue  # no member can be similar enough
                shared = np.bincount(take_runs(holders, firsts[at], counts[at]), minlength=len(own))
                similar = np.flatnonzero(100 * shared >= percent * (len(shingles) + sizes - shared))
                groups.join(similar, np.full(len(similar), k))
        linked = np.flatnonzero(groups.first != np.arange(len(ids)))
        return pa.table({"a": ids[linked], "b": ids[groups.first[linked]]})
    return run


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5,
                      percent: int = 80, group_size: int = 128, common_share: float = 0.00002,
                      broadcast_bytes: int = 32 << 20) -> DataFrame:
    """Classes of documents linked by similar sets of ``width``-word shingles.

    Two documents link when their sets' intersection is at least ``percent``
    hundredths of their union. Returns for each row ``doc_id``, ``n_shingles``
    and ``component_id``, the smallest id reachable by links. Fewer than
    ``width`` words are one shingle; null texts and texts without words have
    none and link with nothing, as do null ids. Repeated rows are in one class.

    Documents with equal sets are compared once. Groups have about
    ``group_size`` members; a task's group holds one of them and up to about
    4,096 documents that ask about it, and returns at most a link for each.
    The work on a family of near copies grows with its documents times its
    groups.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    common = spark.sparkContext.broadcast(_common_shingles(docs, width, common_share))
    profiles = checkpointed(docs.mapInArrow(
        _profiles(common, width, percent),
        "doc_id long, n_shingles long, k1 long, k2 long, probes array<long>"))
    # Documents with equal sets go by the smallest id among them.
    classes = (profiles.where("n_shingles > 0 and doc_id is not null").groupBy("k1", "k2")
               .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("probes").alias("probes")))
    one = classes.select("id", "n", F.explode("probes").alias("probe"))
    shared = one.groupBy("probe").agg(F.count("n").alias("n_docs")).where("n_docs > 1").select("probe")
    met = checkpointed(one.join(shared, "probe"))

    # Sorting by the smallest shared probe puts similar documents side by side.
    order = ["like", "id"]
    grouped = (met.groupBy("id").agg(F.min("probe").alias("like")).repartitionByRange(*order).sortWithinPartitions(*order)
               .withColumn("place", F.monotonically_increasing_id())
               .select("id", F.floor(F.col("place") / group_size).alias("group")))
    placed = checkpointed(met.join(grouped, "id"))
    holders = placed.groupBy("probe", "group").agg(F.count("*").alias("holders"), F.min("n").alias("low"), F.max("n").alias("high"))
    # Sets whose sizes differ too much cannot be similar, nor can those with too few probes in common.
    enough = F.expr(f"1 + {_MARGIN} * ((any_value(n) * {percent} + 99) div 100) div 100")
    meetings = checkpointed(
        placed.withColumnRenamed("group", "own").join(holders, "probe")
        .where((F.col("own") < F.col("group")) | ((F.col("own") == F.col("group")) & (F.col("holders") > 1)))
        .where((F.col("n") * 100 >= F.col("low") * percent) & (F.col("high") * 100 >= F.col("n") * percent))
        .groupBy("id", "own", "group").agg(F.collect_list("probe").alias("probes"), enough.alias("enough"))
        .where(F.size("probes") >= F.col("enough")))
    asking = meetings.where("own < group").select("id", "group")
    members = (placed.join(meetings.select("group", F.explode("probes").alias("probe")).distinct(), ["probe", "group"], "left_semi")
               .groupBy("id", "group").agg(F.count("*").alias("probes"), enough.alias("enough"))
               .where("probes >= enough").select("id", "group"))
    turns = asking.groupBy("group").agg(F.ceil(F.count("*") / 4096).cast("int").alias("turns"))
    every = F.transform(F.sequence(F.lit(0), F.coalesce("turns", F.lit(1)) - 1), lambda k: F.struct("group", k.alias("turn"), F.lit(False).alias("asks")))
    one_of = F.array(F.struct("group", F.pmod(F.xxhash64("id"), F.col("turns")).cast("int").alias("turn"), F.lit(True).alias("asks")))
    places = checkpointed(members.join(turns, "group", "left").select("id", every.alias("places"))
                          .union(asking.join(turns, "group").select("id", one_of))
                          .groupBy("id").agg(F.flatten(F.collect_list("places")).alias("places")))
    # A few short rows are sent to all texts; many go the other way.
    size = places.agg(F.sum(16 + 24 * F.size("places"))).first()[0] or 0
    wanted = docs.withColumnRenamed("doc_id", "id").join(F.broadcast(places) if size <= broadcast_bytes else places, "id")
    links = (wanted.mapInArrow(_sets(width), f"id long, places {places.schema['places'].dataType.simpleString()}, shingles binary")
             .select("id", "shingles", F.explode("places").alias("place")).select("id", "shingles", "place.*")
             .groupBy("group", "turn").applyInArrow(_open_groups(percent), "a long, b long"))
    components = connected_components(links, "a", "b").withColumnRenamed("node", "id")
    return (profiles.select("doc_id", "n_shingles", "k1", "k2")
            .join(classes.select("k1", "k2", "id").join(components, "id", "left"), ["k1", "k2"], "left")
            .select("doc_id", "n_shingles", F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(),
                    F.coalesce("component", "id")).otherwise(F.col("doc_id")).alias("component_id")))
