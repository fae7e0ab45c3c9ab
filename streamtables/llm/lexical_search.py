"""Ranked word search over all documents, term at a time.

Every task builds the posting lists of the searched terms for a block of its
documents and takes each query's terms from the rarest to the most frequent.
A document gets an accumulator at the first of its terms. As soon as the
terms still to come cannot lift a new document to the k-th best partial
score, no accumulators are created any more; those that exist are brought up
to their exact scores. What a task found in earlier blocks raises the bar for
later ones. The tasks' best documents are then merged.

Only counts of the searched terms and the best documents are shuffled, never
texts or posting lists.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from streamtables.llm.common import text_parts

# In UTF-8, terms are runs of ASCII letters and digits and of all bytes above 0x7F; only A-Z are lower-cased.
_FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_PIECE = 4 << 20
_ALL_DOCS, _ALL_TERMS = -1, -2


def term_counts(data: bytes, count_of: Callable[[list[bytes]], Counter] = Counter) -> tuple[Counter, int]:
    """How often each term occurs in a UTF-8 text, and how many terms it has. Long texts are read in pieces."""
    folded, counts, total, first = data.translate(_FOLDED), Counter(), 0, 0
    while first < len(folded):
        last = folded.find(b" ", first + _PIECE)
        last = len(folded) if last < 0 else last
        terms = folded[first:last].split()
        counts.update(count_of(terms))
        total += len(terms)
        first = last
    return counts, total


def _searched(index: dict[bytes, int]) -> Callable[[list[bytes]], Counter]:
    return lambda terms: Counter(map(index.get, terms))


def _statistics(index: dict[bytes, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's number of documents with each searched term, of documents with any term, and of all terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for part in text_parts(batches, "text"):
            for text in part["text"].cast(pa.large_binary()):
                counts, total = term_counts(text.as_py(), _searched(index))
                found.update(counts.keys())
                found[_ALL_DOCS] += total > 0
                found[_ALL_TERMS] += total
        found.pop(None, None)
        yield pa.RecordBatch.from_pydict({"term": pa.array(found.keys(), pa.int64()), "n": pa.array(found.values(), pa.int64())})
    return run


class _Block:
    """Posting lists of one block of documents, with each posting's share of the score before the term's weight."""

    def __init__(self, ids: list[int], sizes: list[int], rows: list[np.ndarray], terms: list[np.ndarray],
                 counts: list[np.ndarray], n_terms: int, docs: int, all_terms: int):
        self.ids = np.array(ids)
        row, term, count = (np.concatenate(v) for v in (rows, terms, counts))
        order = np.argsort(term, kind="stable")
        self.rows, count = row[order], count[order]
        length = 100 - 25 + 25 * np.array(sizes) * docs // all_terms
        self.shares = 1_000_000_000 * count // (1000 * count + 12 * length[self.rows])
        self.starts = np.searchsorted(term[order], np.arange(n_terms + 1))
        self.largest = np.zeros(n_terms, np.int64)
        some = np.flatnonzero(np.diff(self.starts))
        if len(some):
            self.largest[some] = np.maximum.reduceat(self.shares, self.starts[some])

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, bar: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the documents that may be among the ``k`` best; ``bar`` is a k-th score known before.

        ``terms`` come rarest first.
        """
        totals = np.zeros(len(self.ids), np.int64)
        bounds = (weights * self.largest[terms])[::-1].cumsum()[::-1]  # of each term and all after it
        creating = True
        for term, weight, bound in zip(terms, weights, bounds):
            if creating:
                reached = max(bar, np.partition(totals, -k)[-k] if len(totals) > k else 0)
                creating = bound >= reached
            postings = slice(self.starts[term], self.starts[term + 1])
            rows, gains = self.rows[postings], weight * self.shares[postings]
            if not creating:
                kept = totals[rows] > 0
                rows, gains = rows[kept], gains[kept]
            totals[rows] += gains
        last = np.partition(totals, -k)[-k] if len(totals) > k else 0
        found = np.flatnonzero(totals >= max(last, bar, 1))
        return totals[found], self.ids[found]


def _search(index: dict[bytes, int], queries: dict[int, tuple[np.ndarray, np.ndarray]], k: int, docs: int, all_terms: int,
            block_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's ``k`` best documents for each query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {q: (np.empty(0, np.int64), np.empty(0, np.int64)) for q in queries}

        def flush(held: tuple[list, ...]) -> None:
            if not held[0]:
                return
            block = _Block(*held, len(index), docs, all_terms)
            for q, (terms, weights) in queries.items():
                scores, ids = best[q]
                new, new_ids = block.best(terms, weights, k, scores[-1] if len(scores) == k else 0)
                scores, ids = np.concatenate([scores, new]), np.concatenate([ids, new_ids])
                order = np.lexsort((ids, -scores))[:k]
                best[q] = scores[order], ids[order]

        held, size = ([], [], [], [], []), 0
        for part in text_parts(batches, "text"):
            for doc, text in zip(part["doc_id"].to_pylist(), part["text"].cast(pa.large_binary())):
                data = text.as_py()
                counts, total = term_counts(data, _searched(index))
                counts.pop(None, None)
                size += len(data)
                if counts:
                    ids, sizes, rows, terms, tfs = held
                    rows.append(np.full(len(counts), len(ids)))
                    ids.append(doc)
                    sizes.append(total)
                    terms.append(np.fromiter(counts.keys(), np.int64, len(counts)))
                    tfs.append(np.fromiter(counts.values(), np.int64, len(counts)))
            if size >= block_bytes:
                flush(held)
                held, size = ([], [], [], [], []), 0
        flush(held)
        sizes = [len(ids) for _, ids in best.values()]
        yield pa.RecordBatch.from_pydict({
            "query_id": pa.array(np.repeat(np.array(list(best), np.int64), sizes)),
            "doc_id": pa.array(np.concatenate([ids for _, ids in best.values()])),
            "score": pa.array(np.concatenate([scores for scores, _ in best.values()]))})
    return run


def _best_first(found: DataFrame, k: int, *within: str) -> DataFrame:
    order = Window.partitionBy("query_id", *within).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 20, doc_id: str = "doc_id", text: str = "text",
                     query_id: str = "query_id", query_text: str = "text", query_bytes: int = 8 << 20,
                     block_bytes: int = 32 << 20) -> DataFrame:
    """The ``k`` best documents for each query: ``query_id, rank, doc_id, score``.

    A term's weight falls with the number of documents that hold it; its
    share in a document grows with its occurrences there and falls with the
    document's length. All of it is integer arithmetic, so equal inputs give
    equal scores on any cluster. Equal scores rank by smaller id; documents
    without a common term are not returned.

    Rows without an id take no part, nor do null texts. Query rows that repeat
    an id are one query with the terms of all; repeated documents count and
    are returned each on their own. Empty tables give no rows.

    Queries are sent to all tasks. More than about ``query_bytes`` of them are
    split into several sets, each of which reads the documents anew.
    """
    asked = (queries.select(F.col(query_id).cast("long").alias("query_id"), F.col(query_text).cast("string").alias("text"))
             .where("query_id is not null and text is not null"))
    docs = (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
            .where("doc_id is not null and text is not null"))
    sets = -(-(asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // query_bytes)
    found = docs.sparkSession.createDataFrame([], "query_id long, doc_id long, score long")
    for part in range(sets):
        found = found.union(_search_set(docs, asked.where(F.pmod(F.xxhash64("query_id"), F.lit(sets)) == part), k, block_bytes))
    # First within groups of tasks, so that a query's finds from very many tasks never meet in one.
    near = _best_first(found.withColumn("part", F.spark_partition_id() % 64), k, "part")
    return _best_first(near.drop("rank", "part"), k).select("query_id", "rank", "doc_id", "score")


def _search_set(docs: DataFrame, asked: DataFrame, k: int, block_bytes: int) -> DataFrame:
    wanted: dict[int, Counter] = {}
    for row in asked.collect():
        wanted.setdefault(row["query_id"], Counter()).update(term_counts(row["text"].encode())[0])
    index = {term: place for place, term in enumerate(sorted(set().union(*wanted.values())))}
    counted = docs.mapInArrow(_statistics(index), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = {r["term"]: r["n"] for r in counted.collect()}  # one number for each searched term
    docs_with_terms, all_terms = found.get(_ALL_DOCS, 0), found.get(_ALL_TERMS, 0)
    plans = {}
    for query, counts in wanted.items():
        terms = sorted((found[index[t]], index[t], n) for t, n in counts.items() if index[t] in found)
        weights = [n * math.floor(1000 * math.log((2 * docs_with_terms + 2) / (2 * df + 1))) for df, _, n in terms]
        if terms:
            plans[query] = np.array([t for _, t, _ in terms]), np.array(weights, np.int64)
    if not plans:
        return docs.sparkSession.createDataFrame([], "query_id long, doc_id long, score long")
    return docs.mapInArrow(_search(index, plans, k, docs_with_terms, all_terms, block_bytes), "query_id long, doc_id long, score long")
