"""Personal data by rules and a skip-chain conditional random field.

Rules find e-mail addresses, IP addresses, payment cards and phone numbers.
They miss other spellings of the same thing, such as a number repeated
without its country code. So all tokens with a digit or an at sign form a
graph: neighbours are linked, and so are repetitions of a token however far
apart. Loopy message passing over each document's graph spreads the labels
that the rules gave, weighed against the look of each token.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from streamtables.llm.common import hashed_share, text_parts

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]){12,}")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")
_MARK = re.compile(r"[0-9@]")
_SPACE = re.compile(r"\s")

Span = tuple[int, int, int]  # kind, start, end


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def rule_spans(text: str) -> list[Span]:
    """What the rules find, by kind and start.

    An e-mail address is ``local@domain.tld``; an IP address four numbers up
    to 255; a card 13 to 19 digits, single spaces or hyphens between them, that
    pass the Luhn check; a phone number starts with + and has 9 to 15 digits.
    """
    spans, free = [], 0
    for m in _DOMAIN.finditer(text):
        free = max(free, text.rfind("@", free, m.start()) + 1)
        before = text[free: m.start()]
        start = free + len(before.rstrip(_LOCAL))
        if start < m.start():
            spans.append((0, start, m.end()))
            free = m.end()
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
            spans.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = _NO_DIGIT.sub("", m[0])
        if len(digits) <= 19 and _luhn(digits):
            spans.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_NO_DIGIT.sub("", m[0])) <= 15:
            spans.append((3, *m.span()))
    return spans


@dataclass
class Graph:
    """The marked tokens of some documents, their links and the rules' labels (0: none)."""

    docs: np.ndarray
    spans: np.ndarray
    features: np.ndarray
    labels: np.ndarray
    near: np.ndarray
    same: np.ndarray


def _tokens(text: str) -> Iterator[tuple[int, int]]:
    """Tokens with a digit or an at sign, without the punctuation around them."""
    at = 0
    while mark := _MARK.search(text, at):
        head = text[at: mark.start()]
        head = head.rsplit(None, 1)[-1] if head and not head[-1].isspace() else ""
        space = _SPACE.search(text, mark.end())
        start, at = mark.start() - len(head), space.start() if space else len(text)
        token = text[start:at]
        start += len(token) - len(token.lstrip("\"'.,;:!?*#$%&<>[]{}="))
        yield start, start + len(token.strip("\"'.,;:!?*#$%&<>[]{}="))


def _features(token: str) -> list[float]:
    digits = sum(map(str.isdigit, token))
    letters = sum(map(str.isalpha, token))
    return [1.0, *(digits == n for n in range(1, 5)), 5 <= digits <= 7, 8 <= digits <= 12, 13 <= digits <= 19, digits > 19,
            letters > 0, letters > digits, "@" in token, token.count(".") == 3, "-" in token, "(" in token]


def graph_of(texts: list[str], rules: list[list[Span]]) -> Graph:
    docs, spans, features, labels, near, same = [], [], [], [], [], []
    for doc, (text, found) in enumerate(zip(texts, rules)):
        label_at = sorted((start, end, kind + 1) for kind, start, end in found)
        last_seen: dict[str, int] = {}
        previous, k = -2, 0
        for start, end in _tokens(text):
            if end <= start:
                continue
            node, token = len(spans), text[start:end]
            while k < len(label_at) and label_at[k][1] <= start:
                k += 1
            labels.append(label_at[k][2] if k < len(label_at) and label_at[k][0] < end else 0)
            if start - previous == 1:
                near.append((node - 1, node))
            digits = _NO_DIGIT.sub("", token)
            core = digits if len(digits) > 3 else token.lower()
            if len(core) > 3:
                if core in last_seen:
                    same.append((last_seen[core], node))
                last_seen[core] = node
            docs.append(doc)
            spans.append((start, end))
            features.append(_features(token))
            previous = end
    pairs = lambda x: np.array(x, np.int64).reshape(-1, 2)
    return Graph(np.array(docs, np.int64), pairs(spans), np.array(features, float).reshape(-1, len(_features(""))),
                 np.array(labels, np.int64), pairs(near), pairs(same))


@dataclass
class FieldModel:
    """Weights of token features, and log potentials of neighbours' and repetitions' labels."""

    weights: np.ndarray
    near: np.ndarray
    same: np.ndarray


def fit_field(texts: list[str]) -> FieldModel:
    """Learn from the labels that the rules give to some texts."""
    n = len(KINDS) + 1
    graph = graph_of(texts, [rule_spans(t) for t in texts])
    weights = np.zeros((len(_features("")), n))
    weights[0, 0] = 2.0
    # A token that repeats part of a find without being found itself is one that the rules missed: it teaches nothing.
    known = np.ones(len(graph.labels), bool)
    ends = np.concatenate([graph.same, graph.same[:, ::-1]])
    known[ends[(graph.labels[ends[:, 0]] == 0) & (graph.labels[ends[:, 1]] > 0), 0]] = False
    if known.any():
        x, y = graph.features[known], np.eye(n)[graph.labels[known]]
        for _ in range(300):
            p = np.exp(x @ weights - np.logaddexp.reduce(x @ weights, axis=1, keepdims=True))
            weights -= 0.5 * (x.T @ (p - y) / len(x) + 1e-3 * weights)

    def potentials(pairs: np.ndarray, alike: float) -> np.ndarray:
        """How much more often two labels meet than by chance, smoothed towards agreement."""
        counts = 0.5 + alike * np.eye(n)
        pairs = pairs[known[pairs].all(axis=1)]
        np.add.at(counts, (graph.labels[pairs[:, 0]], graph.labels[pairs[:, 1]]), 1)
        counts = counts + counts.T
        share = counts.sum(axis=0) / counts.sum()
        return np.log(counts / counts.sum() / np.outer(share, share))
    return FieldModel(weights, potentials(graph.near, 1.0), potentials(graph.same, 20.0))


def label_shares(graph: Graph, model: FieldModel, rounds: int = 10) -> np.ndarray:
    """Each token's label probabilities after ``rounds`` of sum-product messages; the rules' labels are given."""
    own = graph.features @ model.weights
    given = graph.labels > 0
    own[given] = -50.0
    own[given, graph.labels[given]] = 0.0
    ends = np.concatenate([graph.near, graph.same])
    ends = np.concatenate([ends, ends[:, ::-1]])
    links = len(ends) // 2
    tables = np.concatenate([np.repeat(model.near[None], len(graph.near), 0), np.repeat(model.same[None], len(graph.same), 0)])
    tables = np.concatenate([tables, tables.transpose(0, 2, 1)])
    messages = np.zeros((len(ends), own.shape[1]))
    for _ in range(rounds if links else 0):
        total = own.copy()
        np.add.at(total, ends[:, 1], messages)
        back = np.concatenate([messages[links:], messages[:links]])
        new = np.logaddexp.reduce((total[ends[:, 0]] - back)[:, :, None] + tables, axis=1)
        messages = 0.5 * messages + 0.5 * (new - np.logaddexp.reduce(new, axis=1, keepdims=True))
    np.add.at(own, ends[:, 1], messages)
    return np.exp(own - np.logaddexp.reduce(own, axis=1, keepdims=True))


def personal_spans(texts: list[str], model: FieldModel, sure: float = 0.9) -> list[list[tuple[int, int, int, bool]]]:
    """Kind, start, end and whether a rule found it, by kind and start, for each text."""
    rules = [rule_spans(t) for t in texts]
    graph = graph_of(texts, rules)
    out = [[(*s, True) for s in found] for found in rules]
    if len(graph.labels):
        shares = label_shares(graph, model)
        best = shares.argmax(axis=1)
        new = np.flatnonzero((best > 0) & (graph.labels == 0) & (shares.max(axis=1) >= sure))
        last = (-1, -1, -1)
        for k in new.tolist():
            doc, kind, (start, end) = int(graph.docs[k]), int(best[k]) - 1, graph.spans[k].tolist()
            if last == (doc, kind, start - 1):  # parts of one number
                start = out[doc].pop()[1]
            out[doc].append((kind, start, end, False))
            last = (doc, kind, end)
    return [sorted(spans) for spans in out]


def train_field(docs: DataFrame, text: str = "text", documents: int = 2000) -> FieldModel:
    """Fit on a bounded sample: about ``documents`` texts, 20,000 characters of each at most."""
    rows = docs.select(F.col(text).cast("string").alias("text")).where("text rlike '[0-9@]'")
    share = min(1.0, documents / max(1, rows.count()))
    sample = rows.where(hashed_share("text", share)).select(F.substring("text", 1, 20_000).alias("text"))
    return fit_field([r["text"] for r in sample.orderBy(F.xxhash64("text"), "text").limit(2 * documents).collect()])


def find_personal_data(docs: DataFrame, model: FieldModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal data in every whole text.

    Returns ``doc_id`` and ``entities``, an array of ``kind``, ``start``,
    ``end`` (code points, end exclusive), ``value`` and ``rule`` (a rule found
    it), in the order of :data:`KINDS`, then of start. Null and empty texts
    have none. Rows are handled one by one where they are read, so repeated
    ones stay and an empty table gives an empty result.
    """
    entity = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "value": pa.string(), "rule": pa.bool_()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches, "text"):
            texts = [t or "" for t in part["text"].to_pylist()]
            found = [[{"kind": KINDS[k], "start": a, "end": b, "value": t[a:b], "rule": rule} for k, a, b, rule in spans]
                     for t, spans in zip(texts, personal_spans(texts, model))]
            yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "entities": pa.array(found, pa.list_(entity))})
    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, entities array<struct<kind:string,start:int,end:int,value:string,rule:boolean>>"))
