"""Token ids of whole texts, with each distinct word encoded once per task.

Byte-pair encoders cut a text before every single space that stands between
two other characters, and encode what lies between the cuts on its own. A
worker therefore remembers the ids of the words it has seen.
"""

from __future__ import annotations

import itertools
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from streamtables.llm.common import take_runs, text_parts

# Of some strings: all their ids in a row, and the number of ids of each.
Encoder = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


class _Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str | tuple[str]) -> int:
        self[word] = n = len(self)
        return n


class WordMemory:
    """Encodes texts through ``encode``, remembering about the first ``most`` words, frequent ones among them."""

    def __init__(self, encode: Encoder, most: int = 250_000) -> None:
        self._encode, self._most = encode, most
        self._numbers = _Numbers()
        self._ids = np.empty(0, np.uint32)
        self._lengths = np.empty(0, np.int64)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row and the number of ids of each text; null counts as empty."""
        number, known = self._numbers.__getitem__, len(self._numbers)
        texts = [t or "" for t in texts]
        rows = []
        for text in texts:
            first, *others = text.split(" ")
            rows.append([number((first,)), *map(number, others)])  # a text's first word has no space before it
        fresh = list(itertools.islice(self._numbers, known, None))
        # Cuts next to other white space are none; texts with such words are encoded as they are.
        plain = [bool(w) and not w[0].isspace() and not w[-1].isspace()
                 for w in (x if isinstance(x, str) else x[0] for x in fresh)]
        ids, lengths = self._encode([" " + w if isinstance(w, str) else w[0] for w, p in zip(fresh, plain) if p])
        counts = np.full(len(fresh), -1, np.int64)
        counts[np.array(plain, bool)] = lengths
        remembered = self._ids, self._lengths
        self._ids, self._lengths = np.concatenate([self._ids, ids]), np.concatenate([self._lengths, counts])

        words = np.fromiter(itertools.chain.from_iterable(rows), np.int64)
        lengths = self._lengths[words]
        ends = np.cumsum([len(r) for r in rows])
        whole = np.flatnonzero(np.minimum.reduceat(lengths, np.r_[0, ends[:-1]]) < 0) if len(rows) else []
        stored = np.maximum(self._lengths, 0)
        starts = np.cumsum(stored) - stored
        flat = take_runs(self._ids, starts[words], np.maximum(lengths, 0))
        if known >= self._most:
            self._ids, self._lengths = remembered
            for word in fresh:
                del self._numbers[word]
        before = np.r_[0, np.cumsum(np.maximum(lengths, 0))][np.r_[0, ends]] if len(rows) else np.zeros(1, np.int64)
        if not len(whole):
            return flat, np.diff(before)
        other, other_lengths = self._encode([texts[k] for k in whole])
        parts = [flat[a:b] for a, b in zip(before[:-1], before[1:])]
        for k, ids in zip(whole, np.split(other, np.cumsum(other_lengths)[:-1])):
            parts[k] = ids
        return np.concatenate(parts), np.array([len(p) for p in parts], np.int64)


def read_tokenizer(spark: SparkSession, path: str):
    """The tokenizer file's content, sent once to every executor; the file need only exist here."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


@lru_cache(maxsize=2)
def library_memory(tokenizer_json: str) -> WordMemory:
    """Words encoded by the tokenizers library, kept for all tasks of a worker."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def whole(strings: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(strings, add_special_tokens=False)]

    direct = _direct_encoder(tokenizer, whole)

    def encode(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [direct(s) for s in strings]
        others = [k for k, ids in enumerate(found) if ids is None]
        for k, ids in zip(others, whole([strings[k] for k in others])):
            found[k] = ids
        return (np.fromiter(itertools.chain.from_iterable(found), np.uint32),
                np.array([len(x) for x in found], np.int64))
    return WordMemory(encode)


# A word of Latin letters that no normalization but lower case changes, and marks after it.
_LATIN = r"A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u012F\u0131-\u017F"
_PLAIN_WORD = re.compile(rf"( ?)([{_LATIN}]+)([!-&(-/:-@\[-`{{-~]*)")
_PROBES = ["word", " word", " Word,", "Über", " déjà...", " señor!?)", " STRASSE", " a", " x_", " Œuvre;", " internationalisation-"]


def _direct_encoder(tokenizer, whole: Callable[[list[str]], list[list[int]]]) -> Callable[[str], list[int] | None]:
    """Encodes plain words by the tokenizer's merges alone, which takes a third of the time; None for other strings.

    Most tokenizers cut a plain word into its letters and the marks after
    them. Two ways are known to prepare the letters: with a sign for the space
    before them, or in lower case without one. The way that gives the probes
    the ids that the whole tokenizer gives them is taken, if any.
    """
    from tokenizers.pre_tokenizers import ByteLevel

    shown = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
    signs = {k: shown(chr(k))[0][0] for k in range(0xC0, 0x180)}
    merge, space = tokenizer.model.tokenize, shown(" ")[0][0]

    def encoder(lower: bool) -> Callable[[str], list[int] | None]:
        @lru_cache(maxsize=10_000)
        def ids_of(piece: str) -> list[int]:
            return [t.id for t in merge(piece)]

        def encode(string: str) -> list[int] | None:
            match = _PLAIN_WORD.fullmatch(string)
            if not match:
                return None
            before, letters, marks = match.groups()
            letters = letters.lower() if lower else letters
            letters = letters if letters.isascii() else letters.translate(signs)
            ids = [t.id for t in merge(space + letters if before and not lower else letters)]
            return ids + ids_of(marks) if marks else ids
        return encode

    for direct in (encoder(False), encoder(True)):
        if [direct(p) for p in _PROBES] == whole(_PROBES):
            return direct
    return lambda string: None


def encoded_parts(batches: Iterator[pa.RecordBatch], column: str, memory: WordMemory,
                  end_id: int | None = None) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows with their texts' ids, each text followed by ``end_id`` if given: batch, ids, ids of each row."""
    for part in text_parts(batches, column):
        ids, lengths = memory.encode(part.column(column).to_pylist())
        if end_id is not None:
            ids, lengths = np.insert(ids, np.cumsum(lengths), end_id), lengths + 1
        yield part, ids, lengths


def binary_slices(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Runs of an array as a column of bytes."""
    offsets = np.r_[0, np.cumsum(lengths)] * values.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), [
        None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())
