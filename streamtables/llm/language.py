"""Language identification by a convolutional network over bytes.

Texts are cut into windows of fixed length. Every byte has a short vector;
filters two, three and four bytes wide slide over them, each filter keeps its
largest response in the window, and a softmax layer turns these into language
probabilities. A text's languages are weighed over all its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from streamtables.llm.common import hashed_share

UNKNOWN = "und"
WINDOW = 256
_WIDTHS = (2, 3, 4)
_EMBEDDING, _FILTERS = 8, 8  # sizes of a byte's vector, and filters of each width
_REACH = max(_WIDTHS)
SLACK = 1.0  # by how much an open model's windows may miss the limits, in natural logarithms of odds


@dataclass
class LanguageModel:
    """Languages and the network's parameters; without languages every text is unknown.

    An open model's network has one more output, for no language, and
    ``limits``: how far windows of 1, 2, 4, ... bytes may favour that output.
    """

    languages: list[str]
    parameters: dict[str, np.ndarray]
    limits: np.ndarray | None = None

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        scores = _forward(self.parameters, windows)[0]
        return scores - np.logaddexp.reduce(scores, axis=1, keepdims=True)

    def least_margin(self, windows: np.ndarray, batch_windows: int = 512) -> float:
        """The least lead of the best language over the output for no language."""
        least = np.inf
        for k in range(0, len(windows), batch_windows):
            found = self.log_probabilities(windows[k: k + batch_windows])
            least = min(least, float((found[:, :-1].max(axis=1) - found[:, -1]).min()))
        return least


def _mask() -> np.ndarray:
    """Zero where a filter is narrower than the widest one."""
    wide = np.repeat(_WIDTHS, _FILTERS)
    return np.repeat(np.arange(_REACH)[:, None] < wide, _EMBEDDING, axis=0).astype(np.float32)


def _patches(p: dict[str, np.ndarray], windows: np.ndarray) -> np.ndarray:
    vectors = p["bytes"][windows].reshape(len(windows), -1)
    return np.lib.stride_tricks.sliding_window_view(vectors, _REACH * _EMBEDDING, axis=1)[:, ::_EMBEDDING]


def _forward(p: dict[str, np.ndarray], windows: np.ndarray) -> tuple[np.ndarray, ...]:
    patches = np.ascontiguousarray(_patches(p, windows))
    responses = (patches.reshape(-1, patches.shape[2]) @ p["filters"]).reshape(len(windows), -1, p["filters"].shape[1])
    pooled = np.maximum(responses.max(axis=1) + p["shift"], 0)
    return pooled @ p["weights"] + p["base"], pooled, responses, patches


def windows_of(data: bytes) -> np.ndarray:
    """A text's bytes in rows of ``WINDOW``, the last one filled up with zeros."""
    rows = max(1, -(-len(data) // WINDOW))
    out = np.zeros(rows * WINDOW, np.uint8)
    out[: len(data)] = np.frombuffer(data, np.uint8)
    return out.reshape(rows, WINDOW)


def fit_languages(texts: list[str], languages: list[str], rounds: int = 12, seed: int = 7) -> LanguageModel:
    """Train on the windows of some labelled texts with Adam steps on the cross-entropy."""
    names = sorted(set(languages))
    random = np.random.default_rng(seed)
    own = [windows_of(t.encode("utf-8", "surrogatepass")) for t in texts]
    if not names:
        return LanguageModel([], {})
    x = np.concatenate(own)
    y = np.repeat([names.index(v) for v in languages], [len(w) for w in own])
    n = len(_WIDTHS) * _FILTERS
    p = {"bytes": random.normal(0, 0.5, (256, _EMBEDDING)), "filters": random.normal(0, 0.3, (_REACH * _EMBEDDING, n)) * _mask(),
         "shift": np.zeros(n), "weights": random.normal(0, 0.3, (n, len(names))), "base": np.zeros(len(names))}
    p = {k: v.astype(np.float32) for k, v in p.items()}
    mean, spread, step = {k: np.zeros_like(v) for k, v in p.items()}, {k: np.zeros_like(v) for k, v in p.items()}, 0
    for _ in range(rounds):
        order = random.permutation(len(x))
        for first in range(0, len(x), 64):
            rows = order[first: first + 64]
            scores, pooled, responses, patches = _forward(p, x[rows])
            error = np.exp(scores - np.logaddexp.reduce(scores, axis=1, keepdims=True))
            error[np.arange(len(rows)), y[rows]] -= 1
            error /= len(rows)
            back = (error @ p["weights"].T) * (pooled > 0)
            best = responses.argmax(axis=1)
            seen = patches[np.arange(len(rows))[:, None], best]  # the patch behind each filter's largest response
            to_bytes = np.zeros_like(p["bytes"])
            moved = (back[:, :, None] * p["filters"].T).reshape(len(rows), n, _REACH, _EMBEDDING)
            np.add.at(to_bytes, x[rows][np.arange(len(rows))[:, None, None], best[:, :, None] + np.arange(_REACH)], moved)
            slopes = {"bytes": to_bytes, "filters": np.einsum("nf,nfd->df", back, seen) * _mask(), "shift": back.sum(axis=0),
                      "weights": pooled.T @ error, "base": error.sum(axis=0)}
            step += 1
            for k, slope in slopes.items():
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                spread[k] = 0.999 * spread[k] + 0.001 * slope * slope
                p[k] = (p[k] - 0.01 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.999**step)) + 1e-7)).astype(np.float32)
    return LanguageModel(names, p)


def _foreign(text: str, random: np.random.Generator) -> str:
    """The text with its letters exchanged among themselves or for those of another script."""
    letters = sorted(set(filter(str.isalpha, text.lower())))
    others = random.permutation(letters)
    if random.random() < 0.3:
        start = int(random.integers(0x370, 0xD000))
        others, text = [chr(start + k % 64) for k in range(len(letters))], text[: len(text) // 3 + 1]
    exchange = dict(zip(letters, map(str, others)))
    exchange |= {k.upper(): v.upper() for k, v in exchange.items() if len(k.upper()) == 1}
    return "".join(exchange.get(c, c) for c in text)


def fit_open_languages(texts: list[str], languages: list[str], rounds: int = 4, seed: int = 7) -> LanguageModel:
    """Like :func:`fit_languages`, for a model that also tells texts in no learned language.

    Every other text of a language trains the network, whole, in capitals,
    and as short pieces with and without a key. The rest set the limits. Texts labelled ``und`` count as
    texts in no language.
    """
    random = np.random.default_rng(seed)
    labelled = sorted(zip(languages, texts))
    shown, names, unseen = [], [], []
    for k, (name, text) in enumerate(labelled):
        if k % 2 and name != UNKNOWN:
            unseen += [text.encode("utf-8", "surrogatepass"), text.upper().encode("utf-8", "surrogatepass")]
            continue
        size = int(2 ** random.uniform(2, np.log2(WINDOW)))
        place = int(random.integers(0, max(1, len(text) - size + 1)))
        key = "".join(random.choice(list("0123456789abcdef"), 40))  # keys and numbers belong to no language
        own = [text, text[place: place + size], text.upper(), f"{text[place: place + size // 2]} {key}"]
        shown += own + [_foreign(t, random) for t in own]
        names += [name] * len(own) + [UNKNOWN] * len(own)
    if not set(names) - {UNKNOWN}:
        return LanguageModel([], {})
    model = fit_languages(shown, names, rounds, seed)
    order = np.argsort([n == UNKNOWN for n in model.languages], kind="stable")
    p = model.parameters | {"weights": model.parameters["weights"][:, order], "base": model.parameters["base"][order]}
    model = LanguageModel([model.languages[k] for k in order[:-1]], p, np.full(WINDOW.bit_length(), -np.inf))
    for k in range(len(model.limits)):
        size = 1 << k
        pieces = [windows_of(t[at: at + size]) for t in unseen if len(t) >= size for at in random.integers(0, len(t) - size + 1, 4)]
        if pieces:
            model.limits[k] = model.least_margin(np.concatenate(pieces))
        elif k:
            model.limits[k] = model.limits[k - 1]
    return model


def labelled_sample(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                    per_language: int = 500, chars: int = 512) -> tuple[list[str], list[str]]:
    """Texts and languages of about ``per_language`` documents of each language, ``chars`` characters of each.

    The characters are a stretch from anywhere in the text. Rows without a
    language, without an id or without letters are left out.
    """
    rows = (docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"), F.col(lang).cast("string").alias("lang"))
            .where("lang is not null and id is not null"))
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return [], []
    share = F.create_map(*[F.lit(v) for k, n in counts.items() for v in (k, min(1.0, per_language / n))])[F.col("lang")]
    place = 1 + F.pmod(F.xxhash64("id", F.lit("place")), F.greatest(F.lit(1), F.length("text") - chars + 1)).cast("int")
    sample = (rows.where(hashed_share("id", share))
              .select("id", "lang", F.substring(F.col("text"), place, F.lit(chars)).alias("text"))
              .where(r"text rlike '\\p{L}'").orderBy(F.xxhash64("id"), "text", "lang")
              .limit(2 * per_language * len(counts)).collect())
    return [r["text"] for r in sample], [r["lang"] for r in sample]


def train_languages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                    per_language: int = 500, chars: int = 512, reject: bool = False) -> LanguageModel:
    """Fit on the :func:`labelled_sample` of the documents; with ``reject``, a model that tells texts in no learned language."""
    fit = fit_open_languages if reject else fit_languages
    return fit(*labelled_sample(docs, doc_id, text, lang, per_language, chars))


def _predict(texts: pd.Series, model: LanguageModel, batch_windows: int = 512) -> pd.DataFrame:
    known = [bool(model.languages) and t is not None and any(map(str.isalpha, t)) for t in texts]
    names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
    sums = np.zeros((len(texts), len(model.languages)))
    fitting = np.zeros(len(texts))  # bytes in windows that fit a language, less those in others
    held, owners, count = [], [], 0

    def flush() -> None:
        windows, own = np.concatenate(held), np.concatenate(owners)
        for k in range(0, len(windows), batch_windows):
            part = windows[k: k + batch_windows]
            filled = (part != 0).sum(axis=1)
            found = model.log_probabilities(part)
            if model.limits is not None:
                found, foreign = found[:, :-1], found[:, -1]
                fits = found.max(axis=1) - foreign >= model.limits[np.log2(np.maximum(filled, 1)).astype(int)] - SLACK
                np.add.at(fitting, own[k: k + batch_windows], np.where(fits, filled, -filled))
            np.add.at(sums, own[k: k + batch_windows], found * filled[:, None] / WINDOW)  # a short last window says less

    for k in np.flatnonzero(known):
        held.append(windows_of(texts.iloc[k].encode("utf-8", "surrogatepass")))
        owners.append(np.full(len(held[-1]), k))
        count += len(held[-1])
        if count >= 16 * batch_windows:
            flush()
            held, owners, count = [], [], 0
    if held:
        flush()
    some = np.flatnonzero(known)
    if len(some):
        shares = np.exp(sums[some] - np.logaddexp.reduce(sums[some], axis=1, keepdims=True))
        best = shares.argmax(axis=1)
        names[some], scores[some] = np.array(model.languages, object)[best], shares[np.arange(len(some)), best]
        names[fitting < 0], scores[fitting < 0] = UNKNOWN, 0.0
    return pd.DataFrame({"lang": names, "score": np.clip(scores, 0, 1)})


def language_of(text: Column, model: LanguageModel) -> Column:
    """The language of each whole text with its probability, as a struct of ``lang`` and ``score``.

    Texts that are null or have no letter are ``und`` with score 0, and with an
    open model also those that mostly fit no language. Every window of a text
    counts, however long it is. Repeated rows get equal answers; an empty table
    stays empty.
    """
    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield _predict(texts, model)
    return predict(text)
