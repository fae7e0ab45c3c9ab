"""Text quality by compression.

Two zstandard dictionaries are built, one from texts labelled good and one
from texts labelled bad. A text like the good ones compresses better with the
first. The difference of the two compressed sizes, over the text's own size,
is turned into a probability by logistic regression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, functions as F

from streamtables.llm.common import hashed_share


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    slope: float
    base: float
    part_bytes: int = 1024


@lru_cache(maxsize=4)
def _compressors(model: QualityModel) -> list[zstandard.ZstdCompressor]:
    out = []
    for content in (model.bad, model.good):
        dictionary = zstandard.ZstdCompressionDict(content)
        dictionary.precompute_compress(level=3)
        out.append(zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_content_size=False, write_dict_id=False))
    return out


def size_difference(text: str | None, model: QualityModel) -> float:
    """Compressed size with the bad texts' dictionary less that with the good ones', over the text's size.

    Long texts are compressed in parts, as the dictionaries count for less the
    more of a text has gone before. Null and empty texts give 0.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    bad, good = (sum(len(c.compress(data[k: k + model.part_bytes])) for k in range(0, len(data), model.part_bytes))
                 for c in _compressors(model))
    return (bad - good) / max(1, len(data))


def fit_quality(texts: list[str], labels: list[int], dictionary_bytes: int = 262_144) -> QualityModel:
    """Build the dictionaries from every other text and calibrate on the rest.

    Needs texts of both labels; with only one, or none, every score is the
    share of good labels (one half without any).
    """
    good = np.array(labels, int) == 1
    if not len(texts) or good.all() or not good.any():
        share = float(np.clip(good.mean(), 0.01, 0.99)) if len(texts) else 0.5
        return QualityModel(b"", b"", 0.0, float(np.log(share / (1 - share))))

    def dictionary(own: np.ndarray) -> bytes:
        chosen = [texts[k].encode("utf-8", "surrogatepass") for k in np.flatnonzero(own)]
        parts = [t[k: k + 512] for t in chosen[::2] or chosen for k in range(0, len(t), 512)]
        try:
            return zstandard.train_dictionary(dictionary_bytes, parts).as_bytes()
        except zstandard.ZstdError:  # too little text to select from: it is taken as it is
            return b"".join(parts)[-dictionary_bytes:]

    model = QualityModel(dictionary(good), dictionary(~good), 1.0, 0.0)
    held = np.concatenate([np.flatnonzero(g)[1::2] if g.sum() > 1 else np.flatnonzero(g) for g in (good, ~good)])
    x = np.array([size_difference(texts[k], model) for k in held])
    y = good[held].astype(float)
    scale = x.std() or 1.0
    z, w = np.stack([x / scale, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(50):  # Newton steps with a small ridge
        p = 1 / (1 + np.exp(-z @ w))
        h = (z * (p * (1 - p))[:, None]).T @ z + 0.05 * np.eye(2)
        w -= np.linalg.solve(h, z.T @ (p - y) + 0.05 * w)
    return QualityModel(model.good, model.bad, float(w[0] / scale), float(w[1]))


def train_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  quality: str = "quality", per_label: int = 1500, chars: int = 4000) -> QualityModel:
    """Fit on a bounded sample: about ``per_label`` documents of each label, ``chars`` characters of each.

    The characters are a stretch from anywhere in the text. Null labels and
    texts are left out; of repeated labels for a document the lowest counts.
    """
    labelled = (labels.select(F.col(doc_id).alias("id"), F.col(quality).cast("int").alias("label"))
                .where("label in (0, 1) and id is not null").groupBy("id").agg(F.min("label").alias("label")))
    shares = {r["label"]: min(1.0, per_label / r["n"]) for r in labelled.groupBy("label").agg(F.count("*").alias("n")).collect()}
    share = F.when(F.col("label") == 1, shares.get(1, 0.0)).otherwise(shares.get(0, 0.0))
    sample = labelled.where(hashed_share("id", share))  # a few thousand ids, whatever the input
    place = 1 + F.pmod(F.xxhash64("id", F.lit("place")), F.greatest(F.lit(1), F.length("text") - chars + 1)).cast("int")
    rows = (docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text")).where("text is not null")
            .join(F.broadcast(sample), "id")
            .select("id", "label", F.substring(F.col("text"), place, F.lit(chars)).alias("text"))
            .orderBy(F.xxhash64("id"), "text").limit(4 * per_label).collect())
    return fit_quality([r["text"] for r in rows], [r["label"] for r in rows])


def quality_score(text: Column, model: QualityModel) -> Column:
    """The probability that each whole text is good; null and empty texts get that of no evidence."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            x = np.array([size_difference(t, model) if model.slope else 0.0 for t in texts], float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(model.slope * x + model.base, -500, 500))))
    return score(text)
