"""Helpers shared by the text and embedding operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from streamtables.session import checkpoint_root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed now and kept in the session's shared checkpoint folder.

    Later steps read the files, so a lost executor costs none of the work.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def fold(doc_id: str, folds: int = 4) -> Column:
    """A document's fold for held-out tests, fixed by its id alone."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def hashed_share(key: str, share: Column | float) -> Column:
    """True for about ``share`` of the keys, always the same ones."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_000)) < F.lit(share) * 1_000_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def text_parts(batches: Iterator[pa.RecordBatch], column: str,
               part_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``part_bytes`` of text; one longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = batch.column(column).cast(pa.large_string())
        offsets = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset:][: batch.num_rows + 1]
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[first] + part_bytes, side="right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last


def take_runs(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``flat[s: s + n]`` of every start and length, joined into one array."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.05) -> np.ndarray:
    """Slopes of the columns of ``x`` and, last, the base of a logistic regression on labels 0 and 1."""
    scale = np.append(x.std(axis=0), 1.0)
    scale[scale == 0] = 1.0
    z, w = np.column_stack([x, np.ones(len(x))]) / scale, np.zeros(x.shape[1] + 1)
    for _ in range(50):  # Newton steps
        p = 1 / (1 + np.exp(-np.clip(z @ w, -500, 500)))
        w -= np.linalg.solve((z.T * (p * (1 - p))) @ z + ridge * np.eye(len(w)), z.T @ (p - y) + ridge * w)
    return w / scale
