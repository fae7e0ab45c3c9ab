"""Byte-pair encoding and decoding in batched numpy merge rounds.

The symbols of many words lie in one flat array. Each round looks up all
neighbouring pairs by binary search over the sorted pair keys, picks every
word's pair of lowest rank, and merges it wherever it occurs in the word,
from the left. Words without a known pair leave the array.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from streamtables.llm.common import take_runs
from streamtables.llm.tokens import WordMemory, binary_slices, encoded_parts, read_tokenizer

# How byte-level vocabularies of this family cut text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# White space as the pattern means it; the separators U+001C to U+001F are none.
_SPACE = r"\t-\r \x85\xa0  -     　"


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file.

    Printable bytes stand for themselves, the others for the letters from
    U+0100 on.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = (b for b in range(256) if b not in shown)
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class BytePairs:
    """A vocabulary's merges as sorted arrays."""

    def __init__(self, tokenizer_json: str) -> None:
        file = json.loads(tokenizer_json)
        vocabulary = file["model"]["vocab"]
        letters = _byte_letters()
        self._special = {t["content"]: t["id"] for t in file["added_tokens"]}
        content = {n: bytes(letters[c] for c in token) for token, n in vocabulary.items() if token not in self._special}
        content |= {n: token.encode() for token, n in self._special.items()}
        size = max(content) + 1
        self._contents = np.frombuffer(b"".join(content.get(k, b"") for k in range(size)), np.uint8)
        self._sizes = np.array([len(content.get(k, b"")) for k in range(size)], np.int64)
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._of_byte = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self._of_byte[byte] = vocabulary[letter]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in file["model"]["merges"]]
        left, right, both = (np.array([vocabulary[x] for x in side], np.int64)
                             for side in ([a for a, _ in pairs], [b for _, b in pairs], [a + b for a, b in pairs]))
        self._base = size
        keys = left * size + right
        self._ranks = np.argsort(keys, kind="stable")
        self._keys, self._merged = keys[self._ranks], both[self._ranks]
        self._words = regex.compile(WORDS.replace(r"[^\s", f"[^{_SPACE}").replace(r"\s", f"[{_SPACE}]").replace(r"\S", f"[^{_SPACE}]"))
        self._cut = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")")

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some words in a row, and the number of ids of each."""
        lengths = np.array([len(w) for w in words], np.int64)
        symbols = self._of_byte[np.frombuffer(b"".join(words), np.uint8)]
        owners = np.repeat(np.arange(len(words)), lengths)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        none = len(self._keys)
        while len(symbols):
            pairs = symbols[:-1] * self._base + symbols[1:]
            at = np.minimum(np.searchsorted(self._keys, pairs), none - 1)
            ranks = np.append(np.where((self._keys[at] == pairs) & (owners[1:] == owners[:-1]), self._ranks[at], none), none)
            firsts = np.flatnonzero(np.r_[True, owners[1:] != owners[:-1]])
            counts = np.diff(np.r_[firsts, len(owners)])
            best = np.repeat(np.minimum.reduceat(ranks, firsts), counts)
            over = best == none
            if over.any():
                done.append((owners[over], symbols[over]))
            chosen = (ranks == best) & ~over
            # In a run like "aaa" the pairs overlap; every other one from the left is merged.
            steps = np.arange(len(symbols))
            chosen &= (steps - np.maximum.accumulate(np.where(chosen, -1, steps))) % 2 == 1
            merged = np.flatnonzero(chosen)
            symbols[merged] = self._merged[at[merged]]
            kept = ~over
            kept[merged + 1] = False
            symbols, owners = symbols[kept], owners[kept]
        if not done:
            return np.empty(0, np.uint32), np.zeros(len(words), np.int64)
        owners, symbols = (np.concatenate(x) for x in zip(*done))
        return symbols[np.argsort(owners, kind="stable")].astype(np.uint32), np.bincount(owners, minlength=len(words))

    def encode(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some strings in a row, and the number of ids of each."""
        numbers: dict[str, int] = {}
        found, counts = [], []
        for string in strings:
            parts = self._cut.split(string) if any(t in string for t in self._special) else [string]
            words = [w for k, p in enumerate(parts) for w in ([p] if k % 2 else self._words.findall(p))]
            found += [numbers.setdefault(w, len(numbers)) for w in words]
            counts.append(len(words))
        ids, lengths = self.merge([b"" if w in self._special else w.encode("utf-8", "surrogatepass") for w in numbers])
        for word in self._special.keys() & numbers.keys():
            k = numbers[word]
            ids, lengths[k] = np.insert(ids, lengths[:k].sum(), self._special[word]), 1
        at = np.array(found, np.int64)
        runs = np.r_[0, np.cumsum(lengths[at])]
        return take_runs(ids, (np.cumsum(lengths) - lengths)[at], lengths[at]), np.diff(runs[np.r_[0, np.cumsum(counts)].astype(int)])

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; bytes that are no UTF-8 become U+FFFD."""
        return take_runs(self._contents, self._starts[ids], self._sizes[ids]).tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _pairs(tokenizer_json: str) -> BytePairs:
    return BytePairs(tokenizer_json)


@lru_cache(maxsize=2)
def _memory(tokenizer_json: str) -> WordMemory:
    return WordMemory(_pairs(tokenizer_json).encode)


def encode_documents(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers) of every whole text.

    Null texts count as empty and have no ids. Special tokens written out in a
    text get their own id. Rows are handled one by one where they are read, so
    repeated ones stay and an empty table gives an empty result.
    """
    tokenizer = read_tokenizer(docs.sparkSession, tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, ids, lengths in encoded_parts(batches, "text", _memory(tokenizer.value)):
            yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "n_tokens": pa.array(lengths),
                                              "ids": binary_slices(ids.astype("<u4", copy=False), lengths)})
    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, n_tokens long, ids binary"))


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Adds ``text``, decoded from ``ids``, to the columns of :func:`encode_documents`; null ids count as none."""
    tokenizer = read_tokenizer(encoded.sparkSession, tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _pairs(tokenizer.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                texts = [pairs.decode(np.frombuffer(x or b"", "<u4")) for x in part["ids"].to_pylist()]
                yield pa.RecordBatch.from_pydict({**{n: part[n] for n in ("doc_id", "n_tokens", "ids")}, "text": pa.array(texts, pa.string())})
    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(run, "doc_id long, n_tokens long, ids binary, text string")
